"""Reading, checking and writing the raw and derived tables."""
