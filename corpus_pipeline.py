"""From raw documents to tokens: a corpus for language-model training in five stages.

Each stage works on all that the one before has kept.  Stages are written as Parquet, so
a lost executor repeats the tasks of one stage only.

In every stage a row is judged and removed by itself, whatever its id: rows without an id,
or that share one, are told apart by a stored number.  A null text counts as an empty one,
which every stage keeps, and a table without rows stays one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobmart.llm import byte_pairs, decontamination, near_duplicates, secret_findings, toxicity
from jobmart.operators.membership import set_apart
from jobmart.sources.tables import read_table
from jobmart.storage import TableStore

#: Documents are near duplicates from this similarity on, in percent.  24 bands miss a pair at the limit once in 300,000 cases.
SIMILAR_PERCENT, SIMILAR_BANDS = 80, 24


def numbered(docs: DataFrame, store: TableStore) -> DataFrame:
    """The rows, each as one `row` beside a `number` of its own, stored so that it stays the same."""
    return store.write(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "rows")


def without(rows: DataFrame, dropped: DataFrame, store: TableStore) -> DataFrame:
    """The numbered rows but those in `dropped`; the texts of most rows stay where they are."""
    dropped = store.write(dropped.select("number"), "dropped")
    maybe, others = set_apart(rows, dropped, ["number"], store, "dropped_filter")
    return others.unionByName(maybe.join(dropped, "number", "left_anti")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the `labels` table, accepts.

    Labels of one kind only, or hardly any, teach no difference; then all documents stay.
    """
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs if model.constant is not None else toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    store = TableStore.for_job(spark, "near_duplicates")
    rows = numbered(docs, store)
    groups = near_duplicates.near_duplicate_groups(
        rows.select("number", "row.text"), store, "number", min_percent=SIMILAR_PERCENT, n_bands=SIMILAR_BANDS)
    members = groups.select(F.col("doc_id").alias("number"), "component_id").join(rows.select("number", "row.doc_id"), "number")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    first = members.groupBy("component_id").agg(F.min_by("number", order).alias("first"), F.count("*").alias("n"))
    return without(rows, members.join(first.filter("n > 1"), "component_id").filter("number != first"), store)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is passages of the `benchmark` table."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    store = TableStore.for_job(spark, "contamination")
    rows = numbered(docs, store)
    found = decontamination.find_contamination(rows.select("number", "row.text"), benchmark, store, id_col="number")
    return without(rows, found.filter("contaminated").select(F.col("doc_id").alias("number")), store)


def replace_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and `n_chars` counted anew."""
    ordinary = read_table(spark, tables_dir, "benchmark")
    store = TableStore.for_job(spark, "secrets")
    rows = numbered(docs, store).select(F.col("number").alias("doc_id"), "row.text", F.col("row").dropFields("text").alias("row"))
    clean = secret_findings.without_secrets(rows, secret_findings.judge_findings(rows, ordinary, store))
    anew = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return clean.select(*[anew[c] if c in anew else F.col(f"row.`{c}`") for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and checksums of the remaining documents."""
    return byte_pairs.token_digests(docs, byte_pairs.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", replace_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the `documents` table and returns what the last one returns."""
    store = TableStore.for_job(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(stage(spark, docs, tables_dir), name)
    return docs
