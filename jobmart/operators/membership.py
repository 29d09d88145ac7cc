"""Telling rows that may meet a table's keys from those that surely don't.

A join on a key shuffles whole rows, also those without a partner.  A filter of bounded
size holds one bit for every key, so only rows that it lets through need to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from jobmart.storage import TableStore

#: Most numbers of 64 bits in a filter: 2 MB.  With two million keys it still holds back 88 of 100 others.
FILTER_WORDS = 1 << 18


def _place_and_bit(reference: Column, words: int) -> tuple[Column, Column]:
    spread = F.xxhash64(reference)
    return F.pmod(spread, F.lit(words)).cast("int"), F.pmod(F.shiftright(spread, 32), F.lit(64)).cast("int")


def reference_filter(references: DataFrame, words: int) -> DataFrame:
    """One row with an array of `words` numbers, in which each value of the column
    `reference` sets one bit."""
    place, bit = _place_and_bit(F.col("reference"), words)
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    held = references.select(place.alias("place"), F.call_function("shiftleft", one, bit).alias("bits"))
    empty = references.sparkSession.range(words).select(F.col("id").cast("int").alias("place"), zero.alias("bits"))
    numbers = held.unionByName(empty).groupBy("place").agg(F.bit_or("bits").alias("bits"))
    return numbers.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "bits"))), lambda n: n["bits"]).alias("words"))


def may_be_held(bits: Column, words: int, reference: Column) -> Column:
    """Whether the filter may hold a reference: true for all that it holds, and for few others."""
    place, bit = _place_and_bit(reference, words)
    return F.getbit(F.get(bits, place), bit) == 1


def set_apart(rows: DataFrame, held: DataFrame, key: list[str], store: TableStore, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose `key` may be in the stored table `held`, and the others, whose key is not.

    Key columns have the same types on both sides, and a null counts as a value.  The
    filter is stored as `name`.
    """
    words = max(1, min(FILTER_WORDS, held.count()))
    bits = store.write(reference_filter(held.select(F.xxhash64(*key).alias("reference")), words), name).scalar()
    maybe = may_be_held(bits, words, F.xxhash64(*key))
    return rows.where(maybe), rows.where(~maybe)
