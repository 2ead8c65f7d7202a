"""I/O for tables, CSV deliveries, the shared work directory and restart-safe outputs."""
