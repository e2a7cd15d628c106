"""Operators that prepare training text: deduplication, filtering, formatting and mixing."""
