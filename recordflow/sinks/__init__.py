"""Data sinks: file sets, topics and tables."""
