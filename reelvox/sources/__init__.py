"""Table sources and sinks: fixed schemas, parquet tables and delimited text files."""
