"""Fail a run on bad rows.

A ``raise_error`` inside a projection is not a check: column pruning or a
later filter can skip it.  Checks here run as their own action on a DataFrame
of offending rows, collect a few of them for the message, and raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class DataCheckError(ValueError):
    """Input rows break a rule that the build enforces."""


def fail_on_rows(offenders: DataFrame, message: str, sample: int = 5) -> None:
    """Raise ``DataCheckError`` if ``offenders`` has any row, quoting up to ``sample`` rows."""
    rows = offenders.limit(sample).collect()
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise DataCheckError(f"{message}: {shown}")
