"""Column functions: pure ``Column -> Column`` expressions on Spark built-ins."""

from turnstile.functions.numbers import integer_text, ratio, revenue_text
from turnstile.functions.text import blank_to_null, flag_text, join_notes, promo_label
from turnstile.functions.time import (
    local_date,
    local_iso,
    local_weekday,
    parse_instant,
    utc_wall_time,
)

__all__ = [
    "blank_to_null",
    "flag_text",
    "integer_text",
    "join_notes",
    "local_date",
    "local_iso",
    "local_weekday",
    "parse_instant",
    "promo_label",
    "ratio",
    "revenue_text",
    "utc_wall_time",
]
