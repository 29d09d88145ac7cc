"""Finding benchmark passages in documents by winnowing.

Every run of five words is hashed, and of nine neighbouring runs the smallest hash is
kept.  A passage of thirteen words has nine runs, so it keeps the same hash wherever it
stands: documents that share no kept hash with the benchmark share no such passage.
The others are searched for every passage, and hits that touch are joined to spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from jobmart.operators.membership import set_apart
from jobmart.sources.tables import read_table
from jobmart.storage import TableStore

PASSAGE_WORDS, RUN_WORDS = 13, 5
NEIGHBOURS = PASSAGE_WORDS - RUN_WORDS + 1
#: A document is contaminated if this many times its hit words make up all its words.
CONTAMINATED_SHARE = 20

#: Words are runs of digits, letters and characters beyond ASCII; these stand between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_hashes(text: Column) -> Column:
    """A hash of each word of a text, with A-Z as lower case; none for null."""
    words = F.array_remove(F.split(text, BETWEEN_WORDS), "")
    # Most words have no capital, and comparing is much cheaper than translating.
    folded = F.transform(words, lambda w: F.xxhash64(F.when(F.lower(w) == w, w).otherwise(F.translate(w, _UPPER, _UPPER.lower()))))
    return F.coalesce(folded, F.array().cast("array<long>"))


def _runs(words: Column, length: int) -> Column:
    """A hash of every run of `length` words, in order."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    hashed = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(length))))
    return F.when(F.size(words) >= length, hashed).otherwise(F.array().cast("array<long>"))


def kept_hashes(runs: Column) -> Column:
    """The smallest of each nine neighbouring hashes."""
    starts = F.sequence(F.lit(0), F.size(runs) - NEIGHBOURS)
    smallest = F.transform(starts, lambda i: F.least(*(F.get(runs, i + j) for j in range(NEIGHBOURS))))
    return F.when(F.size(runs) >= NEIGHBOURS, F.array_distinct(smallest)).otherwise(F.array().cast("array<long>"))


def _prints(df: DataFrame, short: list[int]) -> DataFrame:
    """Adds `prints`: kept hashes, and all runs of the lengths of items under thirteen words."""
    df = df.withColumn("_runs", _runs(F.col("words"), RUN_WORDS))
    return df.withColumn("prints", F.concat(kept_hashes(F.col("_runs")), *(_runs(F.col("words"), n) for n in short))).drop("_runs")


def _passages(df: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for every run of each length: `length`, `start` (from 0) and `passage`, its hash."""
    def placed(length: int) -> Column:
        return F.transform(_runs(F.col("words"), length), lambda h, i: F.struct(
            F.lit(length).alias("length"), i.alias("start"), h.alias("passage")))

    keep = [c for c in df.columns if c != "words"]
    return df.select(*keep, F.inline(F.concat(*map(placed, lengths))))


def _whole(items: DataFrame, lengths: list[int]) -> DataFrame:
    """Items of fewer than thirteen words as one passage each."""
    return _passages(items.withColumn("n", F.size("words")), lengths or [PASSAGE_WORDS]).filter("length = n")


def find_contamination(docs: DataFrame, benchmark: DataFrame, store: TableStore,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `n_words`, `n_hit`, `n_items`, `items_sha256`, `contaminated`.

    A passage is a run of thirteen words of a benchmark item, or a whole item of fewer.
    `n_hit` counts the document's words inside passages, `n_items` the items whose
    passages occur, and the checksum is of their ids, sorted as strings and joined by
    commas.  A document is contaminated if hit words make up a twentieth of it.

    Null and empty texts have no words, and items without words have no passages.  Each
    distinct text is searched once, so repeated rows and ids all get their own result.
    Items without an id mark words but are not counted.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Two hashes name a text: rows with equal texts share all that follows.
    keys = {"key": F.xxhash64("text"), "key2": F.xxhash64(F.lit(1), "text")}
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumns(keys)

    items = store.write(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_hashes(F.col("text").cast("string")).alias("words"))
        .filter(F.size("words") > 0).distinct(), "items",
    )
    under = F.size("words") < PASSAGE_WORDS
    short = sorted(r["n"] for r in items.filter(under).select(F.size("words").alias("n")).distinct().collect())  # 12 at most
    index = store.write(
        _prints(items.filter(~under), []).select(F.explode("prints").alias("print"))
        .union(_whole(items.filter(under), short).select("passage")).distinct(), "index",
    )
    passages = store.write(
        _passages(items.filter(~under), [PASSAGE_WORDS]).select("item_id", "length", "passage")
        .union(_whole(items.filter(under), short).select("item_id", "length", "passage")).distinct(), "passages",
    )

    counted = texts.withColumn("words", word_hashes(F.col("text"))).select("doc_id", "key", "key2", "words")
    counted = store.write(
        _prints(counted, short).select("doc_id", "key", "key2", F.size("words").cast("long").alias("n_words"), "prints"), "prints"
    )
    suspects = store.write(
        counted.select("key", "key2", F.explode("prints").alias("print")).join(index, "print", "left_semi")
        .select("key", "key2").distinct(), "suspects",
    )
    maybe, _ = set_apart(texts, suspects, ["key", "key2"], store, "suspects_filter")
    searched = (
        maybe.join(suspects, ["key", "key2"], "left_semi").groupBy("key", "key2").agg(F.any_value("text").alias("text"))
        .select("key", "key2", word_hashes(F.col("text")).alias("words"))
    )
    hits = _passages(searched, [PASSAGE_WORDS, *short]).join(passages, ["length", "passage"])
    hits = store.write(hits.select("key", "key2", "item_id", "start", "length"), "hits")

    before = Window.partitionBy("key", "key2").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    spans = (
        hits.select("key", "key2", "start", "length").distinct().withColumn("new", covered)
        .groupBy("key", "key2").agg(F.sum("new").alias("n_hit"))
    )
    named = hits.groupBy("key", "key2").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    found = spans.join(named, ["key", "key2"])
    n_hit, listed = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return counted.drop("prints").join(found, ["key", "key2"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * CONTAMINATED_SHARE >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the `benchmark` table in all `documents`."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                              TableStore.for_job(spark, "contaminated_documents"))
