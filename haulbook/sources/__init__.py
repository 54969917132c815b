"""Data sources and sinks: table definitions, snapshots, JSON lines and the warehouse."""
