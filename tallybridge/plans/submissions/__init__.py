"""Facility report ingestion, conversion to data-value sets, and delivery logging."""
