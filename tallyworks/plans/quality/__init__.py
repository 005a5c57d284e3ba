"""Data quality checks that validate raw inputs against their table constraints."""
