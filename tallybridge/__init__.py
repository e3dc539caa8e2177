"""Spark jobs that map, transform, validate and track records for delivery to a reporting system."""

__version__ = "0.1.0"
