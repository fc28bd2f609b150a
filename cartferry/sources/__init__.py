"""Table sources and sinks: Parquet directories, catalog databases and JDBC databases."""
