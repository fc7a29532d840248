"""Data sources and sinks: CSV folders, topics, Parquet warehouses and databases."""
