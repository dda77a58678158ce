"""Data sources and sinks: tables, topics, files and databases."""
