"""Reusable relational operators: ranking, dimension lookups, sketches, graphs."""
