"""Data sources and sinks: Parquet tables, the station service and relational databases."""
