"""Reusable DataFrame operators: cleaning, mergeable aggregates, column validation and skew handling."""
