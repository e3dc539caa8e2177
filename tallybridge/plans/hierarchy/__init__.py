"""The org-unit hierarchy: structure, geometry, definitions and rollup reports."""
