"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from jobmart.storage import TableStore


def _smaller_first(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, store: TableStore, name: str = "components") -> DataFrame:
    """The smallest node of each node's component, for nodes that have a smaller one.

    `edges` has columns `a` and `b`.  Returns `node` and `parent`; a node that is
    the smallest of its component has no row.  Each round links every node's larger
    neighbours, then its smaller ones, to the smallest node that it knows, which
    shortens paths until all components are stars.  Rounds are written to the shared
    folder of `store`, and only two numbers per round reach the driver.
    """
    links = store.write(_smaller_first(edges), f"{name}_0")
    before, turn = _state(links), 0
    while True:
        turn += 1
        both = links.select(F.col("node").alias("a"), F.col("parent").alias("b")).unionByName(
            links.select(F.col("parent").alias("a"), F.col("node").alias("b"))
        )
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = _smaller_first(
            both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        wide = store.write(wide, f"{name}_{turn}_wide")
        lowest = wide.groupBy("node").agg(F.min("parent").alias("m"))
        narrow = wide.join(lowest, "node").select(F.col("parent").alias("a"), F.col("m").alias("b"))
        links = store.write(
            _smaller_first(narrow.unionByName(lowest.select(F.col("node").alias("a"), F.col("m").alias("b")))),
            f"{name}_{turn}",
        )
        after = _state(links)
        if after == before:
            return links
        before = after
