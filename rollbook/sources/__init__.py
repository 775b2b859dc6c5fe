"""Read incoming CSV files and workbooks using per-file headers, and landed Parquet tables."""
