"""Reusable DataFrame operators: keyed loading and reference lookups."""
