"""Reusable DataFrame operators: keyed first/last, gap-free ids, checked joins, checks."""

from turnstile.operators.checks import DataCheckError, fail_on_rows
from turnstile.operators.ids import assign_ids
from turnstile.operators.joins import join_small
from turnstile.operators.keyed import first_per_key, last_per_key

__all__ = [
    "DataCheckError",
    "assign_ids",
    "fail_on_rows",
    "first_per_key",
    "join_small",
    "last_per_key",
]
