"""Joins that leave rows without a partner where they are."""

from pyspark.sql import functions as F

from jobmart.operators.membership import set_apart
from jobmart.storage import TableStore


def test_rows_are_set_apart_by_key_and_none_is_lost(spark):
    rows = spark.range(5000).select(F.when(F.col("id") != 7, F.col("id")).alias("k"), F.col("id").cast("string").alias("v"))
    store = TableStore.for_job(spark, "test_membership")
    held = rows.where("k % 50 = 0 OR k IS NULL").select("k")
    maybe, others = set_apart(rows, held, ["k"], store, "filter")
    assert maybe.unionByName(others).count() == 5000
    assert maybe.join(held, maybe.k.eqNullSafe(held.k), "left_semi").count() == 101 and maybe.count() < 400
    none, everything = set_apart(rows, held.limit(0), ["k"], store, "empty_filter")
    assert none.isEmpty() and everything.count() == 5000
