"""Readers and writers for landed documents, hand-kept files and CSV exports."""

from turnstile.sources.landing import (
    read_hand_file,
    read_schedule_events,
    read_team_docs,
    read_team_index,
    table_path,
)

__all__ = [
    "read_hand_file",
    "read_schedule_events",
    "read_team_docs",
    "read_team_index",
    "table_path",
]
