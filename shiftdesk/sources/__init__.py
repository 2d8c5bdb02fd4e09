"""Readers for source tables, exports and workbook folders, each with a declared schema."""
