"""Reusable DataFrame operators: survivor selection, rule-driven cleaning,
key merges, ranking and distribution helpers."""
