"""The service desk's pipelines, with one package per domain.

In each package, `jobs` reads a source and updates a warehouse, `queries` provides predefined reports over a folder of
tables, and `sql` implements the same reports in plain SQL. The remaining modules contain DataFrame transformations.
"""
