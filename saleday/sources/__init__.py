"""Input table readers and crash-safe writers for tables and files."""
