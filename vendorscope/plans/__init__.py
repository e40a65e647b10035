"""The procurement jobs, each a lazy composition of DataFrame operations."""
