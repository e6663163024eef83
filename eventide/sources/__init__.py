"""Reading the raw logs and other tables from a folder of Parquet files."""
