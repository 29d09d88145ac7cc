"""Reproducible shuffling of documents into shards of equal row counts.

Rows are numbered by ascending id, and a Feistel network permutes the numbers.  A
row's place after the shuffle follows from its number, the row count and the seed
alone, so any reader can compute the shard and slot of any row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from jobmart.sources.tables import read_table
from jobmart.storage import TableStore

SHARDS = 24
SEED = 20240301
ROUNDS = 6
#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8

_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def numbered_rows(df: DataFrame, keys: list[str], store: TableStore) -> tuple[DataFrame, int]:
    """Adds `row_number`, gapless from 0 in the order of `keys`, and returns the row
    count too.  Each task numbers one range of the keys; only counts per range are
    summed up.  Rows equal in all keys are numbered in any order."""
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = store.write(ordered.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_place", _INDEX_BITS))
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_size")).collect()  # a number per range of keys
    total, starts = 0, []
    for r in sorted(sizes, key=lambda r: r["_range"]):
        starts.append((r["_range"], total))
        total += r["_size"]
    offsets = df.sparkSession.createDataFrame(starts or [(0, 0)], "_range long, _start long")
    index = F.col("_place").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return placed.join(offsets, "_range").withColumn("row_number", F.col("_start") + index).drop(
        "_range", "_place", "_start"
    ), total


def shuffled_position(row: Column, n: int, seed: int = SEED) -> Column:
    """Where row number `row` of `n` stands after the shuffle: a permutation of 0..n-1.

    The network permutes the smallest square of at least `n` numbers.  A result
    beyond the rows is permuted again until it falls among them (cycle walking); a
    walk can't be longer than the count of numbers beyond the rows.
    """
    side = max(1, math.isqrt(max(n, 1) - 1) + 1)
    keys = F.array(*(F.lit(seed * ROUNDS + r).cast("long") for r in range(ROUNDS)))

    def network(x: Column) -> Column:
        halves = F.struct(F.floor(x / side).cast("long").alias("l"), F.pmod(x, F.lit(side)).cast("long").alias("r"))
        return F.aggregate(
            keys, halves,
            lambda s, key: F.struct(
                s["r"].alias("l"), F.pmod(s["l"] + F.pmod(F.xxhash64(s["r"], key), F.lit(side)), F.lit(side)).cast("long").alias("r")
            ),
            lambda s: s["l"] * F.lit(side).cast("long") + s["r"],
        )

    first = network(row.cast("long"))
    longest = side * side - n + 1
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(longest)), first, lambda x, _: F.when(x < n, x).otherwise(network(x))
    )
    return F.when(first < n, first).otherwise(walked)


def shard_rows(docs: DataFrame, store: TableStore, shards: int = SHARDS, seed: int = SEED,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deals documents to shards whose row counts differ by one at most.

    Returns `doc_id`, `size` (UTF-8 bytes of the text plus 8), `text_crc32`,
    `law` ("rows"), `shard`, `slot` (gapless from 0 in each shard) and `grown_shard`
    (always null: one more shard deals all rows anew).  A null text counts as empty.
    Rows without an id come first in the numbering, rows that repeat an id stand by
    their text's checksum and size; each row gets a place of its own.  Other columns
    are not read, and texts are not moved.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    numbered, total = numbered_rows(rows, ["doc_id", "text_crc32", "size"], store)
    place = numbered.withColumn("_to", shuffled_position(F.col("row_number"), total, seed))
    return place.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.pmod("_to", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_to") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every row of the `documents` table, for 24 shards."""
    return shard_rows(read_table(spark, tables_dir, "documents"), TableStore.for_job(spark, "document_shards"))
