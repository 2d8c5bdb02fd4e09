"""Site workbook ingestion: detecting headers, validating rows and merging them into two tables."""
