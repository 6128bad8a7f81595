"""Data quality checks for delivered files, raw rows, silver rows, feeds and stored tables."""
