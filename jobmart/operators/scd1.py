"""Dimensions kept current by overwrite (SCD type 1), as one merge per load.

Successive upserts of a key in arrival order leave the columns an update
changes at their last arrival's values, and the others at the values of the
row that first inserted the key.  `reduce_arrivals` computes both per key in
one aggregation; `merge` joins that with the stored table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

STAMPS = ["processed_dttm", "processed_dt", "source"]


def reduce_arrivals(rows: DataFrame, key: str, order: list[str], first_cols: list[str],
                    last_cols: list[str]) -> DataFrame:
    """One row per key: `first_cols` from its earliest row and `last_cols` from its
    latest, by `order`.  Partial aggregation keeps a hot key from loading one task."""
    o = F.struct(*order)
    aggs = []
    if first_cols:
        aggs.append(F.min_by(F.struct(*first_cols), o).alias("_first"))
    if last_cols:
        aggs.append(F.max_by(F.struct(*last_cols), o).alias("_last"))
    red = rows.groupBy(key).agg(*aggs)
    return red.select(
        key,
        *[F.col(f"_first.{c}").alias(c) for c in first_cols],
        *[F.col(f"_last.{c}").alias(c) for c in last_cols],
    )


def merge(stored: DataFrame, batch: DataFrame, key: str, columns: list[str], update_cols: list[str],
          keep_stamps_if_equal: list[str] | None = None) -> DataFrame:
    """Whole table after applying a reduced batch (one row per key).

    A key only in the batch is inserted as given.  A stored key in the batch takes
    `update_cols` (stamps included) from the batch and keeps its other columns.
    With `keep_stamps_if_equal`, a stored key whose batch values equal its stored
    values in those columns (NULLs equal) keeps its stored stamps.  Keys absent
    from the batch are unchanged.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in columns])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in columns])
    j = s.join(b, F.col(f"s_{key}") == F.col(f"b_{key}"), "full_outer")
    in_s = F.col(f"s_{key}").isNotNull()
    in_b = F.col(f"b_{key}").isNotNull()
    unchanged = F.lit(False)
    if keep_stamps_if_equal:
        unchanged = F.lit(True)
        for c in keep_stamps_if_equal:
            unchanged = unchanged & F.col(f"s_{c}").eqNullSafe(F.col(f"b_{c}"))
    out = []
    for c in columns:
        sc, bc = F.col(f"s_{c}"), F.col(f"b_{c}")
        if c in update_cols:
            if c in STAMPS and keep_stamps_if_equal:
                val = F.when(in_b & ~(in_s & unchanged), bc).otherwise(sc)
            else:
                val = F.when(in_b, bc).otherwise(sc)
        else:
            val = F.when(in_s, sc).otherwise(bc)
        out.append(val.alias(c))
    return j.select(*out)
