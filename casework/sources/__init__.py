"""Reading and writing tables: Parquet, CSV, JSON Lines and JDBC."""
