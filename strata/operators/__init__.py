"""Reusable DataFrame operators: lookups, anti joins, per-key picks, numbering, checks."""
