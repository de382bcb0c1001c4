"""Where the mart's data comes from and where it is kept.

- :mod:`tillroll.sources.inputs` reads landed Parquet tables of raw rows.
- :mod:`tillroll.sources.csv_files` reads delivered CSV files by position.
- :mod:`tillroll.sources.catalog` keeps each layer's tables in its own
  catalog namespace and replaces them atomically.
"""
