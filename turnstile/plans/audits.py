"""Data-quality audits of the landed inputs and the built tables.

The builds enforce a few hard rules (a venue name must resolve, a venue must
have a zone, a game has two competitors) and silently apply several soft ones
(first listing wins, blank ids drop).  These audits list every row those
rules touch, so problems can be fixed at the source before a load fails or
quietly loses data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions import integer_text, local_date
from turnstile.operators import join_small, last_per_key
from turnstile.plans import dimensions
from turnstile.plans import games as gb
from turnstile.plans.hand import PROMOTION_KEY, promotion_rows
from turnstile.plans.season import Season

AUDIT_SCHEMA = "table_name string, row_number bigint, column_name string, problem string"


def file_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``row_number``: 1-based position in file order (file path, then row in file).

    Files are numbered through a running sum of per-file row counts, a table
    with one row per file.
    """
    per_file = df.groupBy(F.col("file_order.file").alias("__file")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_file.select(
        "__file",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    j = df.join(F.broadcast(offsets), df["file_order.file"] == offsets["__file"])
    return j.withColumn("row_number", (F.col("__offset") + F.col("file_order.row") + 1).cast("bigint")).drop(
        "__file", "__offset"
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _integer_bad(c: Column, allow_point_zero: bool = False) -> Column:
    pattern = r"^\s*[+-]?[0-9]+(\.0)?\s*$" if allow_point_zero else r"^\s*[+-]?[0-9]+\s*$"
    return ~_blank(c) & ~F.coalesce(c.rlike(pattern), F.lit(False))


def _problem(cond: Column, column: str, problem: str) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem")))


def _explode_problems(rows: DataFrame, table: str, problems: list[Column]) -> DataFrame:
    found = rows.select("row_number", F.filter(F.array(*problems), lambda p: p.isNotNull()).alias("ps"))
    return found.select(
        F.lit(table).alias("table_name"), "row_number", F.explode("ps").alias("p")
    ).select("table_name", "row_number", "p.column_name", "p.problem")


def _duplicates(rows: DataFrame, keys: list[str], order: str = "row_number") -> DataFrame:
    """Rows whose key already appeared in an earlier row (null key parts equal)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") > 1).drop("__rn")


def hand_tables_validate_frame(hand: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """One row per problem of each hand-kept row, naming its column."""
    known = zones.withColumn("__known", F.lit(True))
    out = []

    hv = file_row_numbers(hand["hand_venues"])
    out.append(
        _explode_problems(
            hv,
            "hand_venues",
            [
                _problem(_blank(F.col("venue_id")), "venue_id", "missing_key"),
                _problem(_integer_bad(F.col("venue_id")), "venue_id", "bad_integer"),
                _problem(_integer_bad(F.col("capacity")), "capacity", "bad_integer"),
                _problem(~_blank(F.col("indoor")) & ~F.col("indoor").isin("True", "False", "1", "0"), "indoor", "bad_boolean"),
                _problem(~_blank(F.col("grass")) & ~F.col("grass").isin("True", "False", "1", "0"), "grass", "bad_boolean"),
            ],
        )
    )
    hv_keyed = hv.withColumn("k", integer_text(F.col("venue_id"))).where(F.col("k").isNotNull())
    out.append(_dup_rows(_duplicates(hv_keyed, ["k"]), "hand_venues", "venue_id"))

    vz = file_row_numbers(hand["venue_zones"])
    vz = join_small(vz, known, "timezone", "left")
    out.append(
        _explode_problems(
            vz,
            "venue_zones",
            [
                _problem(_blank(F.col("venue_id")), "venue_id", "missing_key"),
                _problem(_integer_bad(F.col("venue_id")), "venue_id", "bad_integer"),
                _problem(F.col("__known").isNull(), "timezone", "bad_zone"),
            ],
        )
    )
    vz_keyed = vz.withColumn("k", integer_text(F.col("venue_id"))).where(F.col("k").isNotNull())
    w = Window.partitionBy("k").orderBy(F.col("row_number").desc())
    superseded = vz_keyed.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") > 1)
    out.append(
        superseded.select(
            F.lit("venue_zones").alias("table_name"),
            "row_number",
            F.lit("venue_id").alias("column_name"),
            F.lit("superseded").alias("problem"),
        )
    )

    pr = file_row_numbers(hand["promotions"])
    out.append(
        _explode_problems(
            pr,
            "promotions",
            [
                _problem(_blank(F.col("venue_id")), "venue_id", "missing_key"),
                _problem(_integer_bad(F.col("venue_id")), "venue_id", "bad_integer"),
                _problem(
                    ~_blank(F.col("game_date_local"))
                    & F.try_to_date(F.col("game_date_local"), "yyyy-MM-dd").isNull()
                    | (~_blank(F.col("game_date_local")) & ~F.col("game_date_local").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")),
                    "game_date_local",
                    "bad_date",
                ),
            ],
        )
    )
    typed = promotion_rows(pr)
    out.append(_dup_rows(_duplicates(typed, PROMOTION_KEY), "promotions", "team_abbr"))

    gr = file_row_numbers(hand["game_revenue"])
    out.append(
        _explode_problems(
            gr,
            "game_revenue",
            [
                _problem(_blank(F.col("game_id")), "game_id", "missing_key"),
                _problem(_integer_bad(F.col("game_id")), "game_id", "bad_integer"),
                _problem(_integer_bad(F.col("revenue"), allow_point_zero=True), "revenue", "bad_integer"),
            ],
        )
    )
    gr_keyed = gr.withColumn("k", integer_text(F.col("game_id"))).where(F.col("k").isNotNull())
    out.append(_dup_rows(_duplicates(gr_keyed, ["k"]), "game_revenue", "game_id"))

    result = out[0]
    for frame in out[1:]:
        result = result.unionByName(frame)
    return result


def _dup_rows(rows: DataFrame, table: str, column: str) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"),
        "row_number",
        F.lit(column).alias("column_name"),
        F.lit("duplicate_key").alias("problem"),
    )


def hand_tables_validate(spark: SparkSession, landing: str) -> DataFrame:
    """Every problem row of the four hand-kept files, including rows the loads drop or ignore."""
    s = Season(spark, landing)
    hand = {name: s.hand(name) for name in ("hand_venues", "venue_zones", "promotions", "game_revenue")}
    return hand_tables_validate_frame(hand, dimensions.known_zones(spark))


# ---------------------------------------------------------------- venue and zone coverage


def settled_candidates_all(s: Season) -> DataFrame:
    """Settled competitions of rostered schedules with no cut-off, as candidates."""
    return gb.candidates(gb.settled_snapshots(s.schedule_events, s.team_abbrs, None))


def venue_lookup_audit_frame(cands: DataFrame, records: DataFrame) -> DataFrame:
    per_name = cands.groupBy("venue_name").agg(F.count(F.lit(1)).alias("n_rows"))
    named = records.where(F.col("name").isNotNull())
    stats = named.groupBy(F.col("name").alias("venue_name")).agg(
        F.countDistinct("venue_id").cast("int").alias("n_venue_ids")
    )
    last = dimensions.venue_name_lookup(records).withColumnRenamed("venue_id", "resolved_venue_id")
    info = stats.join(last, "venue_name")
    j = join_small(per_name, info, "venue_name", "left")
    problem = F.when(F.col("n_venue_ids").isNull(), F.lit("unknown")).when(F.col("n_venue_ids") > 1, F.lit("ambiguous"))
    return j.select(
        "venue_name",
        problem.alias("problem"),
        "n_rows",
        F.coalesce(F.col("n_venue_ids"), F.lit(0)).cast("int").alias("n_venue_ids"),
        "resolved_venue_id",
    ).where(F.col("problem").isNotNull())


def venue_lookup_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Venue names in settled schedules that no venue record has, or that several venue ids share."""
    s = Season(spark, landing, None)
    return venue_lookup_audit_frame(settled_candidates_all(s), s.venue_records)


def zone_coverage_audit_frame(venues: DataFrame, venue_zones: DataFrame, known: DataFrame) -> DataFrame:
    listings = dimensions.zone_listings(venue_zones)
    counts = listings.groupBy("venue_id").agg(F.count(F.lit(1)).cast("int").alias("n_listings"))
    winner = last_per_key(listings, ["venue_id"], ["file_order"]).select("venue_id", "timezone")
    per_id = counts.join(winner, "venue_id")
    per_id = join_small(per_id, known.withColumn("__known", F.lit(True)), "timezone", "left")
    v = venues.select("venue_id").withColumn("__venue", F.lit(True))
    j = v.join(per_id, "venue_id", "full")
    problems = F.array(
        F.when(F.col("__venue") & F.col("n_listings").isNull(), F.lit("no_zone")),
        F.when(F.col("n_listings").isNotNull() & F.col("__known").isNull(), F.lit("invalid_zone")),
        F.when(F.col("__venue").isNull(), F.lit("no_venue")),
        F.when(F.col("n_listings") > 1, F.lit("relisted")),
    )
    rows = j.select("venue_id", "timezone", "n_listings", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
    return rows.select(
        "venue_id", "problem", "timezone", F.coalesce(F.col("n_listings"), F.lit(0)).cast("int").alias("n_listings")
    )


def zone_coverage_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Venues without exactly one usable zone listing, and listings naming no venue."""
    s = Season(spark, landing, None)
    return zone_coverage_audit_frame(s.unnumbered_venues, s.hand("venue_zones"), dimensions.known_zones(spark))


def roster_coverage_audit_frame(
    roster: DataFrame, team_docs: DataFrame, teams: DataFrame, schedule_events: DataFrame
) -> DataFrame:
    on_roster = roster.select("abbr").withColumn("__rostered", F.lit(True))
    docs = team_docs.groupBy(F.col("request_abbr").alias("abbr")).agg(F.count(F.lit(1)).alias("n_docs"))
    mism = (
        team_docs.where(~F.col("team.abbreviation").eqNullSafe(F.col("request_abbr")))
        .groupBy(F.col("request_abbr").alias("abbr"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    team_abbrs = teams.where(F.col("abbr").isNotNull()).select("abbr").distinct().withColumn("__team", F.lit(True))
    sched = schedule_events.groupBy(F.col("schedule_abbr").alias("abbr")).agg(F.count(F.lit(1)).alias("n_sched"))

    no_doc = on_roster.join(docs, "abbr", "left_anti").select("abbr", F.lit("no_team_doc").alias("problem"), F.lit(0).cast("bigint").alias("n_rows"))
    off_roster = docs.join(on_roster, "abbr", "left_anti").select("abbr", F.lit("doc_not_on_roster").alias("problem"), F.col("n_docs").alias("n_rows"))
    mismatch = mism.select("abbr", F.lit("abbr_mismatch").alias("problem"), "n_rows")
    no_sched = team_abbrs.join(sched, "abbr", "left_anti").select("abbr", F.lit("no_schedule").alias("problem"), F.lit(0).cast("bigint").alias("n_rows"))
    sched_off = join_small(sched, team_abbrs, "abbr", "left_anti").select(
        "abbr", F.lit("schedule_not_on_roster").alias("problem"), F.col("n_sched").alias("n_rows")
    )
    return no_doc.unionByName(off_roster).unionByName(mismatch).unionByName(no_sched).unionByName(sched_off)


def roster_coverage_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Rostered teams without documents, documents or schedules off the roster, mismatched abbreviations."""
    s = Season(spark, landing, None)
    return roster_coverage_audit_frame(s.roster, s.team_docs, s.unnumbered_teams, s.schedule_events)


def competitor_shape_audit_frame(cands: DataFrame) -> DataFrame:
    problems = F.array(*[F.when(F.col(p), F.lit(p)) for p in gb.SHAPE_PROBLEMS])
    rows = cands.select("game_id", "fetched_at", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
    return rows.groupBy("game_id", "problem").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("fetched_at").alias("first_fetched_at")
    )


def competitor_shape_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Games whose settled schedule rows break the two-competitor rule."""
    return competitor_shape_audit_frame(settled_candidates_all(Season(spark, landing, None)))


# ---------------------------------------------------------------- references between tables


def orphan_reference_audit_frame(teams, venues, games, promotions, revenue) -> DataFrame:
    def dangling(rows: DataFrame, ref: str, target: DataFrame, target_col: str, relation: str) -> DataFrame:
        refs = rows.where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("__v")).agg(F.count(F.lit(1)).alias("n_rows"))
        keys = target.select(F.col(target_col).alias("__v")).distinct()
        return refs.join(keys, "__v", "left_anti").select(
            F.lit(relation).alias("relation"), F.col("__v").cast("string").alias("key_value"), "n_rows"
        )

    parts = [
        dangling(teams, "venue_id", venues, "venue_id", "team_venue"),
        dangling(games, "team_id", teams, "team_id", "game_team"),
        dangling(games, "opponent_team_id", teams, "team_id", "game_opponent"),
        dangling(promotions, "venue_id", venues, "venue_id", "promotion_venue"),
        dangling(promotions, "team_abbr", teams, "abbr", "promotion_team"),
        dangling(revenue, "game_id", games, "game_id", "revenue_game"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_reference_audit(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """References between the loaded tables that point nowhere."""
    s = Season(spark, landing, as_of)
    return orphan_reference_audit_frame(s.unnumbered_teams, s.unnumbered_venues, s.unnumbered_games, s.promotions, s.revenue)


def promotions_without_game_frame(promotions: DataFrame, games: DataFrame) -> DataFrame:
    """Promotions with no game of their team that local day, with the team's nearest game date.

    The nearest date is found as an as-of lookup: promotion days and the
    team's game days are merged in date order, and the previous and next game
    day come from running ``last``/``first`` ignoring nulls.  A team has few
    distinct days, however many games and promotions.
    """
    days = games.select(F.col("team_abbr"), local_date(F.col("game_dt_local")).alias("d")).where(
        F.col("team_abbr").isNotNull() & F.col("d").isNotNull()
    ).distinct()
    matched_ids = promotions.join(
        days, (promotions["team_abbr"] == days["team_abbr"]) & (promotions["game_date_local"] == days["d"]), "left_semi"
    ).select("id")
    unmatched = promotions.join(matched_ids, "id", "left_anti")
    p = unmatched.select("team_abbr", F.col("game_date_local").alias("d"), F.lit(1).alias("kind")).distinct()
    g = days.select("team_abbr", "d", F.lit(0).alias("kind"))
    merged = g.unionByName(p.where(F.col("d").isNotNull() & F.col("team_abbr").isNotNull()))
    w = Window.partitionBy("team_abbr").orderBy("d", "kind")
    game_day = F.when(F.col("kind") == 0, F.col("d"))
    nearby = merged.select(
        "team_abbr",
        "d",
        "kind",
        F.last(game_day, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("prev"),
        F.first(game_day, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("next"),
    ).where(F.col("kind") == 1)
    before = F.datediff(F.col("d"), F.col("prev"))
    after = F.datediff(F.col("next"), F.col("d"))
    nearest = (
        F.when(F.col("prev").isNull(), F.col("next"))
        .when(F.col("next").isNull(), F.col("prev"))
        .when(before <= after, F.col("prev"))
        .otherwise(F.col("next"))
    )
    near = nearby.select("team_abbr", F.col("d").alias("game_date_local"), nearest.alias("nearest_game_date"))
    return unmatched.join(near, ["team_abbr", "game_date_local"], "left").select(
        "id", "venue_id", "team_abbr", "game_date_local", "event", "short_desc", "nearest_game_date"
    )


def promotions_without_game(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Promotions that match no game of their team on their local date."""
    s = Season(spark, landing, as_of)
    return promotions_without_game_frame(s.promotions, s.unnumbered_games)


def shared_park_tenants_frame(venues: DataFrame, teams: DataFrame) -> DataFrame:
    per = teams.where(F.col("venue_id").isNotNull()).groupBy("venue_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_tenants"), F.array_sort(F.collect_list("abbr")).alias("tenant_abbrs")
    ).where(F.col("n_tenants") >= 2)
    return per.join(venues.select("venue_id", F.col("name").alias("venue_name")), "venue_id").select(
        "venue_id", "venue_name", "n_tenants", "tenant_abbrs"
    )


def shared_park_tenants(spark: SparkSession, landing: str) -> DataFrame:
    """Parks that are home to two or more teams."""
    s = Season(spark, landing)
    return shared_park_tenants_frame(s.unnumbered_venues, s.unnumbered_teams)


def venue_capacity_history_frame(records: DataFrame) -> DataFrame:
    """Versions of each park's (name, capacity, indoor, grass) across team-document fetches."""
    docs = records.where(F.col("source_rank") == 0)
    w = Window.partitionBy("venue_id").orderBy("fetched_at", "doc_id")
    attrs = ["name", "capacity", "indoor", "grass"]
    same = None
    for a in attrs:
        c = F.lag(a).over(w).eqNullSafe(F.col(a))
        same = c if same is None else same & c
    first = F.row_number().over(w) == 1
    marked = docs.select("venue_id", "fetched_at", "doc_id", *attrs, F.when(first | ~same, 1).otherwise(0).alias("new"))
    versioned = marked.withColumn("version", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    starts = versioned.where(F.col("new") == 1)
    wv = Window.partitionBy("venue_id").orderBy("version")
    return starts.select(
        "venue_id",
        F.col("version").cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(wv).alias("valid_to"),
        *attrs,
    )


def venue_capacity_history(spark: SparkSession, landing: str) -> DataFrame:
    """Slowly changing history of each park's record across team document fetches."""
    return venue_capacity_history_frame(Season(spark, landing).venue_records)


def snapshot_revisions_frame(cands: DataFrame) -> DataFrame:
    home = cands.where(F.col("home"))
    vals = ["attendance", "score", "opponent_score"]
    payload = F.struct("fetched_at", *vals)
    per = home.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.countDistinct(F.struct(*vals)).alias("n_distinct"),
        F.min_by(payload, gb.candidate_order(latest=False)).alias("first"),
        F.max_by(payload, gb.candidate_order(latest=True)).alias("last"),
    )
    return per.where((F.col("n_distinct") > 1) & F.col("game_id").isNotNull()).select(
        "game_id",
        "n_snapshots",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("first.attendance").alias("first_attendance"),
        F.col("last.attendance").alias("last_attendance"),
        F.col("first.score").alias("first_score"),
        F.col("last.score").alias("last_score"),
        F.col("first.opponent_score").alias("first_opponent_score"),
        F.col("last.opponent_score").alias("last_opponent_score"),
    )


def snapshot_revisions(spark: SparkSession, landing: str) -> DataFrame:
    """Games whose settled snapshots disagree: first and latest attendance and scores."""
    return snapshot_revisions_frame(settled_candidates_all(Season(spark, landing, None)))
