"""Readers for the input tables, landed files and streams."""
