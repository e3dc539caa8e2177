"""Sync budget lines and indicator rows from budget system snapshots to data values in the target system."""
