"""Declared schemas: the landed documents as read, and the stored tables.

Nothing is inferred.  Ids in feed documents are digit strings and scores are
doubles; both are converted explicitly so that a malformed value becomes a
null that the checks can see rather than a silent read error.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _ddl(text: str) -> StructType:
    fields = []
    for part in text.split(","):
        name, dtype = part.split()
        fields.append((name, _TYPES[dtype]))
    return _struct(*fields)


_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "date": DateType(),
    "double": DoubleType(),
}

# ---------------------------------------------------------------- landed documents

TEAM_REF = _struct(("team", _struct(("abbreviation", StringType()))))
LEAGUE = _struct(("abbreviation", StringType()), ("teams", ArrayType(TEAM_REF)))
SPORT = _struct(("name", StringType()), ("leagues", ArrayType(LEAGUE)))

TEAM_INDEX = _struct(
    ("doc_id", LongType()),
    ("fetched_at", TimestampType()),
    ("sports", ArrayType(SPORT)),
)

ADDRESS = _struct(("city", StringType()), ("state", StringType()), ("zipCode", StringType()))
VENUE_DOC = _struct(
    ("id", StringType()),
    ("fullName", StringType()),
    ("capacity", IntegerType()),
    ("indoor", BooleanType()),
    ("grass", BooleanType()),
    ("address", ADDRESS),
)
TEAM_DOC = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("abbreviation", StringType()),
    ("displayName", StringType()),
    ("location", StringType()),
    ("franchise", _struct(("venue", VENUE_DOC))),
)
TEAM_DOCS = _struct(
    ("doc_id", LongType()),
    ("fetched_at", TimestampType()),
    ("request_abbr", StringType()),
    ("team", TEAM_DOC),
)

COMPETITOR = _struct(
    ("id", StringType()),
    ("homeAway", StringType()),
    ("team", _struct(("abbreviation", StringType()))),
    ("score", _struct(("value", DoubleType()))),
)
COMPETITION = _struct(
    ("attendance", IntegerType()),
    ("neutralSite", BooleanType()),
    ("venue", _struct(("fullName", StringType()))),
    ("notes", ArrayType(_struct(("headline", StringType())))),
    ("competitors", ArrayType(COMPETITOR)),
)
EVENT = _struct(
    ("id", StringType()),
    ("date", StringType()),
    ("shortName", StringType()),
    ("competitions", ArrayType(COMPETITION)),
)
SCHEDULE_EVENTS = _struct(
    ("schedule_abbr", StringType()),
    ("fetched_at", TimestampType()),
    ("event", EVENT),
)

# ---------------------------------------------------------------- hand-kept CSV text

HAND_VENUES = _ddl(
    "venue_id string, name string, capacity string, indoor string, grass string, "
    "city string, state string, zipcode string"
)
VENUE_ZONES = _ddl("venue_id string, city string, timezone string")
PROMOTIONS_TEXT = _ddl(
    "venue_id string, team_abbr string, game_date_local string, event string, short_desc string"
)
GAME_REVENUE_TEXT = _ddl("game_id string, revenue string")

HAND_FILES = {
    "hand_venues": HAND_VENUES,
    "venue_zones": VENUE_ZONES,
    "promotions": PROMOTIONS_TEXT,
    "game_revenue": GAME_REVENUE_TEXT,
}

# ---------------------------------------------------------------- stored tables

TEAMS = _ddl(
    "id bigint, team_id bigint, name string, abbr string, full_name string, "
    "location string, venue_id bigint"
)
VENUES = _ddl(
    "id bigint, venue_id bigint, name string, capacity int, indoor boolean, "
    "grass boolean, city string, state string, zipcode string"
)
GAMES = _ddl(
    "id bigint, game_id bigint, game_dt timestamp, short_name string, notes string, "
    "venue_id bigint, game_dt_local string, game_dt_dow string, attendance int, "
    "neutral_site boolean, team_id bigint, team_abbr string, score int, "
    "opponent_team_id bigint, opponent_team_abbr string, opponent_score int, "
    "winner boolean, canceled boolean"
)
PROMOTIONS = _ddl(
    "id bigint, venue_id bigint, team_abbr string, game_date_local date, "
    "event string, short_desc string"
)
REVENUE = _ddl("id bigint, game_id bigint, revenue bigint")

TABLES = {
    "teams": TEAMS,
    "venues": VENUES,
    "games": GAMES,
    "promotions": PROMOTIONS,
    "revenue": REVENUE,
}

# Unique key of each stored table (insert-or-ignore compares these, nulls equal).
TABLE_KEYS = {
    "teams": ["team_id"],
    "venues": ["venue_id"],
    "games": ["game_id"],
    "promotions": ["team_abbr", "game_date_local", "event"],
    "revenue": ["game_id"],
}

GAME_COLUMNS = [f.name for f in GAMES.fields]
