"""Data sources and sinks: CSV feeds, Parquet directories, databases and JSON exports."""
