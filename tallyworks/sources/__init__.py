"""Table specs and utilities for reading, storing and exporting tables."""
