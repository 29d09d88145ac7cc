"""Walking the location table's parent links (an adjacency list) with joins.

Every location walks up one link per round; a round is one join of the walks
still running with the location table.  The rounds needed equal the deepest
path (a handful for an area tree), and a walk that meets a key it has already
visited stops, so cycles end too.  Each round's state is checkpointed to the
shared checkpoint folder, which keeps the plan short however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from jobmart.session import checkpoint_root
from jobmart.operators.pay import current_versions


def walk_to_root(location_dim: DataFrame) -> DataFrame:
    """One row per location: `visited` (keys from the row up to the last row
    reached), `path` (ids from the last row reached down to the row), `root_rk`,
    `depth` and `complete` (the walk ended at a LVL1 row whose parent is absent)."""
    spark = location_dim.sparkSession
    checkpoint_root(spark)
    loc = location_dim.select("location_rk", "location_id", "location_lvl", "parent_location_rk").dropDuplicates(
        ["location_rk"]
    )
    step = (
        loc.select(
            F.col("location_rk").alias("_n_rk"),
            F.col("location_id").alias("_n_id"),
            F.col("location_lvl").alias("_n_lvl"),
            F.col("parent_location_rk").alias("_n_parent"),
        )
    )
    state = loc.select(
        "location_rk",
        F.col("location_rk").alias("at_rk"),
        F.col("location_lvl").alias("at_lvl"),
        F.col("parent_location_rk").alias("at_parent"),
        F.array("location_rk").alias("visited"),
        F.array("location_id").alias("ids"),
        F.lit(None).cast("boolean").alias("complete"),
    )
    done = None
    while True:
        state = state.checkpoint()
        running = state.where(F.col("complete").isNull())
        finished = state.where(F.col("complete").isNotNull())
        done = finished if done is None else done.unionByName(finished)
        if running.limit(1).count() == 0:
            break
        j = running.join(step, F.col("at_parent") == F.col("_n_rk"), "left")
        no_parent = F.col("_n_rk").isNull()
        cycle = F.array_contains(F.col("visited"), F.col("_n_rk"))
        state = j.select(
            "location_rk",
            F.when(no_parent | cycle, F.col("at_rk")).otherwise(F.col("_n_rk")).alias("at_rk"),
            F.when(no_parent | cycle, F.col("at_lvl")).otherwise(F.col("_n_lvl")).alias("at_lvl"),
            F.when(no_parent | cycle, F.col("at_parent")).otherwise(F.col("_n_parent")).alias("at_parent"),
            F.when(no_parent | cycle, F.col("visited")).otherwise(F.array_append("visited", F.col("_n_rk"))).alias("visited"),
            F.when(no_parent | cycle, F.col("ids")).otherwise(F.array_append("ids", F.col("_n_id"))).alias("ids"),
            F.when(no_parent, F.coalesce(F.col("at_lvl") == "LVL1", F.lit(False)))
            .when(cycle, F.lit(False))
            .alias("complete"),
        )
    return done.select(
        "location_rk",
        F.col("at_rk").alias("root_rk"),
        F.size("ids").cast("int").alias("depth"),
        F.reverse("ids").alias("path"),
        "complete",
        "visited",
    )


def subtree_counts(location_dim: DataFrame, hist: DataFrame) -> DataFrame:
    """Per location: current versions placed on it, on it or anywhere below it, and
    its number of descendants.  Each walk lists a location's ancestors, so
    exploding the walks gives (ancestor, location) pairs once each."""
    walks = walk_to_root(location_dim)
    pairs = walks.select(F.col("location_rk").alias("member"), F.explode("visited").alias("location_rk"))
    direct = current_versions(hist).groupBy("location_rk").agg(F.count(F.lit(1)).alias("n"))
    d = direct.withColumnRenamed("location_rk", "member")
    sub = (
        pairs.join(d, "member", "left")
        .groupBy("location_rk")
        .agg(
            F.sum(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("n_subtree"),
            (F.count(F.lit(1)) - 1).cast("bigint").alias("n_descendants"),
        )
    )
    return (
        walks.select("location_rk")
        .join(direct, "location_rk", "left")
        .join(sub, "location_rk", "left")
        .select(
            "location_rk",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_direct"),
            "n_subtree",
            "n_descendants",
        )
    )
