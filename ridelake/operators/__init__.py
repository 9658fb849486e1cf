"""Reusable DataFrame operators: filters, lookup joins, profiles, sketches."""
