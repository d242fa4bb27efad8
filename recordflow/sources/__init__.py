"""Data sources: JSON Lines, drop folders, Parquet tables and metadata tables."""
