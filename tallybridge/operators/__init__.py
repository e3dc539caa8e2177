"""General-purpose DataFrame operators. None sends an entire group to a single task, regardless of key skew."""
