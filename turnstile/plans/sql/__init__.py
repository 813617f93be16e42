"""Reference SQL (DuckDB dialect) for cross-checking the DataFrame plans.

``season_tables.sql`` rebuilds the season tables in plain SQL over the landed
inputs registered as views under their names; each ``<query>.sql`` file holds
the final SELECT of one query over those tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _as_of_literal(as_of) -> str:
    if as_of is None:
        return "TIMESTAMPTZ '9999-12-31 00:00:00+00'"
    text = str(as_of).replace("T", " ").replace("Z", "+00")
    return f"TIMESTAMPTZ '{text}'"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "season_tables")


def reference_sql(name: str, as_of=None) -> str:
    """Full SQL of query ``name``: the season tables followed by its final SELECT."""
    tables = (_HERE / "season_tables.sql").read_text()
    final = (_HERE / f"{name}.sql").read_text().strip()
    if final[:4].upper() == "WITH":
        # The query's own CTEs continue the shared WITH list.
        final = "," + final[4:]
    return tables.replace("{as_of}", _as_of_literal(as_of)) + "\n" + final
