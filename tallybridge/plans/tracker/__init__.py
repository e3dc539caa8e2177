"""Tracked entities: the target system's program rules, validation against them, and the project document sync."""
