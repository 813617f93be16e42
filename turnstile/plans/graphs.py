"""Graph analyses of the season: connected schedules, PageRank of wins and
Bradley-Terry strengths.

Both are iterative DataFrame jobs over an edge table: each round is a join of
edges with the current node values and a grouped ``min`` or ``sum`` (partial
aggregation before the shuffle, so a club with edges to everyone is folded
map-side).  Node values are staged to the scratch folder every few rounds to
cut the lineage, and convergence is checked on the staged values.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from turnstile.operators import assign_ids
from turnstile.plans.reports import played
from turnstile.plans.season import Season
from turnstile.session import stage

DAMPING = 0.85
# PageRank stops when the total absolute change of a staged round is below this.
PAGERANK_TOLERANCE = 1e-10
PAGERANK_MAX_ROUNDS = 500
FIT_MAX_ROUNDS = 1000
FIT_BLOCK_MB = 64.0
FIT_ROWS = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType()), StructField("weight", DoubleType())])
# Rounds chained in one plan between staged writes and convergence checks.
ROUNDS_PER_CHECK = 10


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable from it (``node``, ``component_id``).

    Min-label propagation: every round each node takes the smallest label
    among itself and its neighbours, until no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = stage(both.distinct(), "cc-edges")
    labels = stage(nodes.select("node", F.col("node").alias("label")), "cc-labels")
    while True:
        offered = both.join(labels, both["src"] == labels["node"]).groupBy(F.col("dst").alias("node")).agg(
            F.min("label").alias("offer")
        )
        updated = labels.join(offered, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        )
        updated = stage(updated, "cc-labels")
        changed = updated.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        if changed.limit(1).count() == 0:
            return updated.withColumnRenamed("label", "component_id")
        labels = updated


def connected_schedules_frame(games: DataFrame) -> DataFrame:
    g = games.where(F.col("team_id").isNotNull() & F.col("opponent_team_id").isNotNull())
    edges = g.select(F.col("team_id").alias("src"), F.col("opponent_team_id").alias("dst"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_teams"))
    return comp.join(sizes, "component_id").select(F.col("node").alias("team_id"), "component_id", "n_teams")


def connected_schedules(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Connected components of teams linked by having played each other."""
    return connected_schedules_frame(Season(spark, landing, as_of).unnumbered_games)


def pagerank(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stationary PageRank (``node``, ``rank``) of a weighted directed graph.

    ``edges`` holds ``src``, ``dst``, ``w``.  Nodes without out-edges spread
    their rank evenly over all nodes.  Because that spread and the teleport
    are both uniform, the ranks are the normalised solution of
    x = (1 - d) / N + d * P'x in which dangling rank is simply dropped; each
    round then reads the previous ranks once, so several rounds chain in one
    plan between staged writes.  Ranks sum to 1.
    """
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    norm = stage(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")), "pr-edges")
    base = stage(nodes.select("node"), "pr-nodes")
    ranks = stage(base.select("node", F.lit(1.0 / n).alias("rank")), "pr-ranks")
    rounds = 0
    while True:
        current = ranks
        for _ in range(ROUNDS_PER_CHECK):
            flow = norm.join(current.select(F.col("node").alias("src"), "rank"), "src").groupBy(
                F.col("dst").alias("node")
            ).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
            current = base.join(flow, "node", "left").select(
                "node",
                (F.lit((1.0 - DAMPING) / n) + F.lit(DAMPING) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
            )
        rounds += ROUNDS_PER_CHECK
        current = stage(current, "pr-ranks")
        delta = current.join(ranks.select("node", F.col("rank").alias("old")), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        ranks = current
        if delta >= PAGERANK_TOLERANCE and rounds >= PAGERANK_MAX_ROUNDS:
            raise RuntimeError(f"ranks still change by {delta} after {rounds} rounds")
        if delta < PAGERANK_TOLERANCE:
            total = ranks.agg(F.sum("rank").alias("total"))
            return ranks.join(F.broadcast(total.withColumn("__one", F.lit(1))), F.lit(1) == F.col("__one")).select(
                "node", (F.col("rank") / F.col("total")).alias("rank")
            )


def win_graph_rank_frame(games: DataFrame) -> DataFrame:
    g = played(games).where(F.col("team_id").isNotNull() & F.col("opponent_team_id").isNotNull())
    nodes = (
        g.select(F.col("team_id").alias("node"))
        .unionByName(g.select(F.col("opponent_team_id").alias("node")))
        .distinct()
    )
    decided = g.where(F.col("score") != F.col("opponent_score"))
    home_won = F.col("score") > F.col("opponent_score")
    edges = decided.select(
        F.when(home_won, F.col("opponent_team_id")).otherwise(F.col("team_id")).alias("src"),
        F.when(home_won, F.col("team_id")).otherwise(F.col("opponent_team_id")).alias("dst"),
    ).groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return pagerank(edges, nodes).select(F.col("node").alias("team_id"), "rank")


def win_graph_rank(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """PageRank of teams on the graph of wins (each loss points from loser to winner)."""
    return win_graph_rank_frame(Season(spark, landing, as_of).unnumbered_games)


def reachable(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes reachable from each root along directed ``src -> dst`` edges: (root, node)."""
    reached = stage(roots.select("root", F.col("root").alias("node")).distinct(), "reach")
    while True:
        step = reached.join(edges, reached["node"] == edges["src"]).select("root", F.col("dst").alias("node"))
        grown = stage(reached.unionByName(step).distinct(), "reach")
        if grown.count() == reached.count():
            return grown
        reached = grown


def bradley_terry_frame(games: DataFrame) -> DataFrame:
    """Maximum-likelihood Bradley-Terry strengths, geometric mean 1 within each component.

    Ties count half a win for each side.  Strengths maximise the likelihood
    through a weighted logistic regression on the pair table (see
    ``fit_logistic``).  The maximum exists within a component only if its "beat"
    graph (i -> j when i took any credit from j) is strongly connected; other
    components get null strengths.
    """
    g = played(games).where(F.col("team_id").isNotNull() & F.col("opponent_team_id").isNotNull())
    credit_home = F.when(F.col("score") > F.col("opponent_score"), 1.0).when(
        F.col("score") == F.col("opponent_score"), 0.5
    ).otherwise(0.0)
    directed = g.select(
        F.col("team_id").alias("i"), F.col("opponent_team_id").alias("j"), credit_home.alias("w")
    ).unionByName(
        g.select(F.col("opponent_team_id").alias("i"), F.col("team_id").alias("j"), (1.0 - credit_home).alias("w"))
    )
    pairs = stage(directed.groupBy("i", "j").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w")), "bt-pairs")
    teams = stage(
        pairs.groupBy(F.col("i").alias("node")).agg(F.sum("w").alias("W"), F.sum("n").alias("n_games")), "bt-teams"
    )
    comps = connected_components(
        pairs.select(F.col("i").alias("src"), F.col("j").alias("dst")), teams.select("node")
    )
    beat = pairs.where(F.col("w") > 0).select(F.col("i").alias("src"), F.col("j").alias("dst"))
    roots = comps.select(F.col("component_id").alias("root")).distinct()
    size = comps.groupBy(F.col("component_id").alias("root")).agg(F.count(F.lit(1)).alias("size"))
    forward = reachable(beat, roots).groupBy("root").agg(F.count(F.lit(1)).alias("fwd"))
    backward = reachable(beat.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots).groupBy("root").agg(
        F.count(F.lit(1)).alias("bwd")
    )
    exists = size.join(forward, "root").join(backward, "root").select(
        F.col("root").alias("component_id"), ((F.col("fwd") == F.col("size")) & (F.col("bwd") == F.col("size"))).alias("ok")
    )
    nodes = stage(
        teams.join(comps, "node").join(exists, "component_id").select("node", "component_id", "ok", "W", "n_games"),
        "bt-nodes",
    )
    fit_pairs = pairs.join(nodes.where("ok").select(F.col("node").alias("i")), "i")
    if fit_pairs.limit(1).count() == 0:
        fit = pairs.sparkSession.createDataFrame([], "team long, beta double")
    else:
        fit = fit_logistic(fit_pairs)
    scale = fit.join(comps.withColumnRenamed("node", "team"), "team").groupBy("component_id").agg(
        F.avg("beta").alias("mean_beta")
    )
    strength = fit.join(comps.withColumnRenamed("node", "team"), "team").join(scale, "component_id").select(
        F.col("team").alias("node"), F.exp(F.col("beta") - F.col("mean_beta")).alias("s")
    )
    return nodes.join(strength, "node", "left").select(
        F.col("node").alias("team_id"),
        F.when(F.col("ok"), F.col("s")).alias("strength"),
        F.col("n_games").cast("bigint").alias("n_games"),
    )


def fit_logistic(pairs: DataFrame) -> DataFrame:
    """Log-strengths ``beta`` per ``team`` maximising the Bradley-Terry likelihood.

    Each pair of teams that met gives a row with label 1 weighted by the first
    one's credit and a row with label 0 weighted by the rest; with 1 at the
    first team and -1 at the second, the logit is the difference of their
    log-strengths.  Fitted by L-BFGS without regularisation or intercept.

    Every round adds up one gradient, as long as there are teams, for each
    block of rows.  Blocks are therefore large, so that a round takes time in
    proportion to pairs and teams, not to their product.
    """
    from pyspark.ml.classification import LogisticRegression

    index = assign_ids(pairs.select(F.col("i").alias("team")).distinct(), ["team"], start=-1, id_col="ix")
    index = index.withColumn("ix", F.col("ix").cast("int"))
    n = index.count()
    met = pairs.where("i < j").join(index.select(F.col("team").alias("i"), F.col("ix").alias("ix_i")), "i").join(
        index.select(F.col("team").alias("j"), F.col("ix").alias("ix_j")), "j"
    )
    # Ids rise with the teams, so the indices of a sparse vector are in order.
    features = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(n).alias("size"),
        F.array("ix_i", "ix_j").alias("indices"),
        F.array(F.lit(1.0), F.lit(-1.0)).alias("values"),
    ).alias("features")
    won = met.select(features, F.lit(1.0).alias("label"), F.col("w").alias("weight"))
    lost = met.select(features, F.lit(0.0).alias("label"), (F.col("n") - F.col("w")).alias("weight"))
    rows = stage(won.unionByName(lost).where("weight > 0"), "bt-rows", FIT_ROWS)
    if rows.isEmpty():
        return index.select("team", F.lit(0.0).alias("beta"))
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        fitIntercept=False,
        regParam=0.0,
        standardization=False,
        maxIter=FIT_MAX_ROUNDS,
        tol=1e-12,
        maxBlockSizeInMB=FIT_BLOCK_MB,
    ).fit(rows)
    if model.summary.totalIterations >= FIT_MAX_ROUNDS:
        raise RuntimeError(f"team strengths did not converge in {FIT_MAX_ROUNDS} rounds")
    betas = pa.table({"ix": pa.array(range(n), pa.int32()), "beta": model.coefficients.toArray()})
    return index.join(pairs.sparkSession.createDataFrame(betas), "ix").select("team", "beta")


def bradley_terry_strength(spark: SparkSession, landing: str, as_of=None) -> DataFrame:
    """Maximum-likelihood Bradley-Terry team strengths fitted to the season's results."""
    return bradley_terry_frame(Season(spark, landing, as_of).unnumbered_games)
