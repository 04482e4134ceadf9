"""Data sources and sinks: CSV feeds, Parquet exports, uploads and the processed folder."""
