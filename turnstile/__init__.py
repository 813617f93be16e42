"""turnstile: a Spark engine for baseball schedules and ballpark crowds.

Landed feed documents (league index, team detail, team schedules) and four
hand-kept CSV-text tables become typed tables (teams, venues, games,
promotions, revenue), load idempotently into a Parquet store, and feed the
attendance views and season reports.  Every step is a DataFrame plan.
"""

__version__ = "0.1.0"
