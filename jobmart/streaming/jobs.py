"""Streaming upkeep of the warehouse.

Sources are parquet files read as a stream with their declared schemas.  Each
job checkpoints its progress, so a stopped job resumes where it stopped, and
each sink is idempotent per micro-batch (see `common`).  State that must
outlive a batch lives either in Spark's state store (streaming aggregations,
one row per key) or in the job's own output tables.

A batch takes all files that wait, unless `files_per_batch` limits it.  Every batch
matches its rows with whole tables or opens the whole state, so with a batch per file a
backlog would cost its files times those tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from jobmart import schemas
from jobmart.operators import integrity, scd1, scd2, staging
from jobmart.plans import loads
from jobmart.sources import TableSource, api
from jobmart.sources.tables import path_exists
from jobmart.storage import CurrentTables, TableStore
from jobmart.streaming.common import read_stream, run_available, write_batch


def _latest_per_key(changes: DataFrame, key: str) -> DataFrame:
    """The newest change of each key in a per-batch change log (`batch` column)."""
    w = Window.partitionBy(key).orderBy(F.desc("batch"))
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


# --- responses ----------------------------------------------------------------------------------


def stream_api_decode(spark: SparkSession, source: str, out: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Judge responses as they land; quarantine the unusable ones with their reason."""
    stream = read_stream(spark, source, schemas.API_RESPONSES, files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        judged = api.judge_responses(batch).drop("value").cache()
        write_batch(judged.drop("body"), out, "judged", batch_id)
        write_batch(judged.where(~F.col("ok")), out, "quarantine", batch_id)
        judged.unpersist()

    run_available(stream.writeStream.foreachBatch(each), checkpoint)
    judged = spark.read.parquet(f"{out}/judged")
    return _latest_per_key(judged, "response_id").select(
        "response_id", "endpoint", "status", "ok", "reason", "n_items"
    )


# --- vacancy feed --------------------------------------------------------------------------------


def stream_vacancy_rejects(spark: SparkSession, source: str, tables_dir: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Quarantine bad feed rows as they land, judged against the stored dimensions.

    A stream-static join checks references; the parquet sink commits each batch
    exactly once, so replays add no rows."""
    t = TableSource(spark, tables_dir)
    emp, cur, loc = loads.stored_keys(t)
    feed = read_stream(spark, source, schemas.VACANCY_FEED, files_per_batch)
    rejects = loads.vacancy_rejects_of(loads.checked_vacancies(feed, emp, cur, loc))
    run_available(rejects.writeStream.format("parquet").option("path", f"{out}/rejects"), checkpoint)
    return spark.read.parquet(f"{out}/rejects")


def stream_extract_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, late_hours: int = 24) -> DataFrame:
    """Per (extract, search): rows, distinct vacancies and late rows, however late.

    Each batch writes additive partial counts and its distinct (extract, search,
    id) triples; the result sums the partials and counts distinct triples."""
    feed = read_stream(spark, source, schemas.VACANCY_FEED, files_per_batch)
    grp = ["load_ts", "search_text"]

    def each(batch: DataFrame, batch_id: int) -> None:
        late = F.col("ingested_at") > F.timestamp_add("HOUR", F.lit(late_hours), F.col("load_ts"))
        partial = batch.groupBy(*grp).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"))
        write_batch(partial, out, "partials", batch_id)
        write_batch(batch.where(F.col("id").isNotNull()).select(*grp, "id").distinct(), out, "ids", batch_id)

    run_available(feed.writeStream.foreachBatch(each), checkpoint)
    partials = spark.read.parquet(f"{out}/partials").groupBy(*grp).agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("late_rows").cast("bigint").alias("late_rows")
    )
    ids = spark.read.parquet(f"{out}/ids").select(*grp, "id").distinct().groupBy(*grp).agg(
        F.count(F.lit(1)).alias("vacancies")
    )
    return partials.join(ids, grp, "left").select(
        *grp, "rows", F.coalesce(F.col("vacancies"), F.lit(0)).cast("bigint").alias("vacancies"), "late_rows"
    )


def stream_new_vacancies(spark: SparkSession, source: str, out: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Announce each vacancy id once, and keep per id its first sighting.

    Announcements come from a streaming de-duplication on id, whose state store
    remembers every id seen across restarts.  The first-sighting table comes from
    a streaming aggregation per id; each batch logs the ids it changed."""
    feed = read_stream(spark, source, schemas.VACANCY_FEED, files_per_batch).where(F.col("id").isNotNull())
    announced = feed.dropDuplicates(["id"]).select(
        "id", "ingested_at", "load_ts", "name", F.col("employer.id").alias("employer_id"),
        F.col("area.id").alias("area_id"),
    )
    run_available(announced.writeStream.format("parquet").option("path", f"{out}/announcements"), f"{checkpoint}/announce")

    order = F.struct("ingested_at", "load_ts", "search_text", "page", "position")
    firsts = feed.groupBy("id").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.min("load_ts").alias("first_load_ts"),
        F.min_by(F.struct("name", F.col("employer.id").alias("employer_id"), F.col("area.id").alias("area_id")), order).alias("f"),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch", F.lit(batch_id)), out, "changes", batch_id)

    run_available(firsts.writeStream.outputMode("update").foreachBatch(each), f"{checkpoint}/firsts")
    latest = _latest_per_key(spark.read.parquet(f"{out}/changes"), "id")
    return latest.select("id", "first_ingested_at", "first_load_ts", "f.name", "f.employer_id", "f.area_id")


class Buckets:
    """A table kept in hash buckets of `vacancy_rk`, of which each batch writes only some.

    `folders` names the folder that holds each bucket's current rows.  Nothing is ever
    replaced in place, so a batch that fails leaves the table as it was.
    """

    def __init__(self, store: TableStore, name: str, n_buckets: int, folders: dict[str, str]):
        self.store, self.name, self.n_buckets, self.folders = store, name, n_buckets, folders

    def of(self, df: DataFrame) -> DataFrame:
        """Rows with their bucket."""
        return df.withColumn("bucket", F.pmod(F.xxhash64("vacancy_rk"), F.lit(self.n_buckets)).cast("int"))

    def read(self, schema: StructType, buckets: list[int] | None = None) -> DataFrame:
        """The current rows of these buckets, or of all; the files of others are not opened."""
        wanted: dict[str, list[int]] = {}
        for bucket, folder in self.folders.items():
            if buckets is None or int(bucket) in buckets:
                wanted.setdefault(folder, []).append(int(bucket))
        spark, columns = self.store.spark, schema.fieldNames()
        if not wanted:
            return spark.createDataFrame([], schema)
        root = self.store.path(self.name)
        # The folders' names are partition values, so this filter chooses the files to read.
        current = reduce(Column.__or__, [(F.col("part") == f) & F.col("bucket").isin(b) for f, b in sorted(wanted.items())])
        stored = spark.read.schema(StructType([*schema.fields]).add("part", "string").add("bucket", "integer"))
        return stored.option("basePath", root).parquet(*[f"{root}/part={f}" for f in sorted(wanted)]).where(current).select(*columns)

    def write(self, df: DataFrame, part: str, buckets: list[int]) -> None:
        """Makes these rows the current ones of these buckets."""
        self.store.write(self.of(df).repartition("bucket"), f"{self.name}/part={part}", ["bucket"], read_back=False)
        self.folders.update({str(b): part for b in buckets})


def incremental_refresh(spark: SparkSession, source: str, tables_dir: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, n_buckets: int = 64) -> DataFrame:
    """Keep the vacancy history current from the streaming feed (compat rule).

    The history lies in `n_buckets` hash buckets of the vacancy key (a number that a started
    history keeps), and so do the stored versions it began with and the first arrival of
    each state, the only feed rows that the rule needs.  A batch validates its rows against
    the stored dimensions, quarantines the rejected ones, and reads and writes the buckets
    of the others.  A late row thus lands in its own extract whenever it arrives.  Only an
    extract older than any seen can move every key's closing, and rewrites all buckets.

    One small file names the current folders after each batch.  A batch that it includes
    already is skipped, so a replay applies nothing twice.
    """
    t = TableSource(spark, tables_dir)
    emp, cur, loc = loads.stored_keys(t)
    current, store = CurrentTables(spark, out), TableStore(spark, out)
    feed = read_stream(spark, source, schemas.VACANCY_FEED, files_per_batch)

    def tables(state: dict) -> list[Buckets]:
        return [Buckets(store, name, state["n_buckets"], state[name]) for name in ("stored", "arrivals", "history")]

    def each(batch: DataFrame, batch_id: int) -> None:
        state = current.read() or {"batch": -1, "n_buckets": n_buckets, "first": None, "stored": {}, "arrivals": {}, "history": {}}
        if state["batch"] >= batch_id:
            return
        stored, arrivals, history = tables(state)
        everything, part = list(range(state["n_buckets"])), f"{batch_id}-{uuid.uuid4().hex}"
        if not state["stored"]:
            stored.write(t("vacancy_hist").select(*schemas.VACANCY_COLUMNS), part, everything)

        checked = loads.checked_vacancies(batch, emp, cur, loc)
        write_batch(loads.vacancy_rejects_of(checked), out, "rejects", batch_id)
        fresh = store.write(arrivals.of(scd2.first_arrivals(loads.accepted_vacancies(checked))), f"fresh/{part}")
        touched = sorted(r["bucket"] for r in fresh.select("bucket").distinct().collect())
        fresh = fresh.drop("bucket")

        first = batch.agg(F.min("load_ts").cast("string")).first()[0]
        if first is not None and (state["first"] is None or first < state["first"]):
            state["first"], rewritten = first, everything
        else:
            rewritten = touched
        if rewritten:
            known = arrivals.read(fresh.schema, touched)
            arrivals.write(scd2.first_arrivals(known.unionByName(fresh)), part, touched)
            extracts = spark.range(1).select(F.lit(state["first"]).cast("timestamp_ntz").alias("load_ts"))
            rows = arrivals.read(fresh.schema, rewritten), stored.read(schemas.VACANCY, rewritten)
            history.write(loads.vacancy_history(*rows, extracts).history, part, rewritten)
        current.replace(state | {"batch": batch_id})

    run_available(feed.writeStream.foreachBatch(each), checkpoint)
    state = current.read()
    return tables(state)[2].read(schemas.VACANCY) if state else t("vacancy_hist").select(*schemas.VACANCY_COLUMNS)


# --- dimensions ----------------------------------------------------------------------------------


def _dimension_table(spark: SparkSession, stored: DataFrame, out: str, key: str, columns: list[str],
                     update: list[str]) -> DataFrame:
    """Stored table merged with the newest aggregate of every key the stream changed."""
    path = f"{out}/changes"
    if not path_exists(spark, path):
        return stored.select(*columns)
    latest = _latest_per_key(spark.read.parquet(path), key)
    batch = latest.select(key, "first.*", "last.*")
    return scd1.merge(stored, batch, key, columns, update)


def stream_currency_rates(spark: SparkSession, source: str, tables_dir: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep the currency table current from dictionary snapshots (compat).

    A streaming aggregation keeps, per key, the entry that is last in (fetched_at,
    position) order, so the result does not depend on how snapshots are split
    into batches or in which order they land."""
    stored = TableSource(spark, tables_dir)("currency_dim")
    snaps = read_stream(spark, source, schemas.CURRENCY_SNAPSHOTS, files_per_batch)
    checked = integrity.check_currencies(staging.map_currency_entries(staging.explode_currency_snapshots(snaps)))
    ok = loads.accepted_currencies(checked)
    order = F.struct("fetched_at", "position")
    update = ["currency_name", "currency_rub_rate", "processed_dttm", "processed_dt"]
    agg = ok.groupBy("currency_rk").agg(
        F.min_by(F.struct("source", "currency_id"), order).alias("first"),
        F.max_by(F.struct(*update), order).alias("last"),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch", F.lit(batch_id)), out, "changes", batch_id)

    rejects = integrity.rejected(checked).select("fetched_at", "position", "currency_id", "rate_text", "reasons")
    run_available(rejects.writeStream.format("parquet").option("path", f"{out}/rejects"), f"{checkpoint}/rejects")
    run_available(agg.writeStream.outputMode("update").foreachBatch(each), f"{checkpoint}/table")
    table = _dimension_table(spark, stored, out, "currency_rk", schemas.CURRENCY_COLUMNS, update)
    return TableStore(spark, out).write(table, f"currency-{uuid.uuid4().hex}")


def stream_employer_upserts(spark: SparkSession, source: str, tables_dir: str, out: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep the employer table current from employer documents (compat), refusing
    documents whose area is not a stored location."""
    t = TableSource(spark, tables_dir)
    stored = t("employer_dim")
    docs = read_stream(spark, source, schemas.EMPLOYER_DOCS, files_per_batch)
    checked = loads.checked_employers(docs, t("location_dim"))
    ok = loads.accepted_employers(checked)
    update = ["employer_name", "employer_url", "location_rk", "processed_dttm", "processed_dt"]
    agg = ok.groupBy("employer_rk").agg(
        F.min_by(F.struct("source", "employer_id"), F.col("_order")).alias("first"),
        F.max_by(F.struct(*update), F.col("_order")).alias("last"),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch", F.lit(batch_id)), out, "changes", batch_id)

    rejects = integrity.rejected(checked).select(
        "fetched_at", "employer_id", "employer_name", "employer_url", F.col("_area_id").alias("area_id"), "reasons"
    )
    run_available(rejects.writeStream.format("parquet").option("path", f"{out}/rejects"), f"{checkpoint}/rejects")
    run_available(agg.writeStream.outputMode("update").foreachBatch(each), f"{checkpoint}/table")
    table = _dimension_table(spark, stored, out, "employer_rk", schemas.EMPLOYER_COLUMNS, update)
    return TableStore(spark, out).write(table, f"employer-{uuid.uuid4().hex}")


# --- jobs over a folder of tables ----------------------------------------------------------------


def _run(spark: SparkSession, job: str):
    store = TableStore.for_job(spark, job)
    return store.root, f"{store.root}/_checkpoint"


def _src(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_api_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _run(spark, "stream_api_decode")
    return stream_api_decode(spark, _src(tables_dir, "api_responses"), out, ck)


def stream_vacancy_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _run(spark, "stream_vacancy_rejects")
    return stream_vacancy_rejects(spark, _src(tables_dir, "vacancy_feed"), tables_dir, out, ck)


def stream_extract_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _run(spark, "stream_extract_counts")
    return stream_extract_counts(spark, _src(tables_dir, "vacancy_feed"), out, ck)


def stream_new_vacancies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _run(spark, "stream_new_vacancies")
    return stream_new_vacancies(spark, _src(tables_dir, "vacancy_feed"), out, ck)


def incremental_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _run(spark, "incremental_refresh")
    return incremental_refresh(spark, _src(tables_dir, "vacancy_feed"), tables_dir, out, ck)


def stream_currency_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _run(spark, "stream_currency_rates")
    return stream_currency_rates(spark, _src(tables_dir, "currency_snapshots"), tables_dir, out, ck)


def stream_employer_upserts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _run(spark, "stream_employer_upserts")
    return stream_employer_upserts(spark, _src(tables_dir, "employer_docs"), tables_dir, out, ck)
