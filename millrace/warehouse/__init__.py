"""The warehouse: typed Parquet tables with one row per id, and the jobs that load and update them."""
