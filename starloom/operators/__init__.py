"""Reusable relational operators: growth, lookups, keys, first/latest, list pairing."""
