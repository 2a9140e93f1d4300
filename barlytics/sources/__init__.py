"""Schema definitions, Parquet readers and the tables that jobs publish."""
