"""General-purpose, skew-tolerant DataFrame operators. No single key has to fit in one task."""
