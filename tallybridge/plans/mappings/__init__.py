"""Lookups, imports, export and maintenance for the table that maps source codes to target ids."""
