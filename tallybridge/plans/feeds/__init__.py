"""Track data fetched from a source system through its change feed and cached snapshots."""
