"""Data quality checks for missing, duplicate, mistyped or silently dropped input records."""
