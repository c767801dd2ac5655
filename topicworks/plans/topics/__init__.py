"""Data quality checks on topics: invalid records, skew, lateness and duplicates."""
