"""A warehouse that lasts between runs, and the jobs that keep it.

The four tables are Parquet folders, and one small file names the current ones.  A load
writes new folders and then replaces that file, so all tables switch in one step and a
failed load leaves the stored tables as they were.  The file also says up to which moment
extracts and documents are applied, so the next run continues from there.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobmart.config import OPEN_END, WAREHOUSE_TABLES
from jobmart.operators import integrity
from jobmart.plans import loads, reports
from jobmart.schemas import WAREHOUSE_SCHEMAS
from jobmart.sources import TableSource, api
from jobmart.storage import CurrentTables, TableStore

# Stored contents of each warehouse table in a folder of tables.
STORED_AS = {"location": "location_dim", "currency": "currency_dim", "employer": "employer_dim", "vacancy": "vacancy_hist"}


class Warehouse:
    """The tables location, currency, employer and vacancy below one folder.

    Opening the same folder again finds what the last load left.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.current = CurrentTables(spark, self.root)
        state = self.current.read()
        self.folders: dict[str, str] = state.get("tables", {})
        self.applied: dict[str, str] = state.get("applied", {})

    @classmethod
    def fresh(cls, spark: SparkSession, store: TableStore) -> "Warehouse":
        return cls(spark, store.path("warehouse"))

    def exists(self, table: str) -> bool:
        return table.lower() in self.folders

    def attach(self, table: str, path: str) -> None:
        """Make stored files the table, unless it exists (files are read, never modified)."""
        if not self.exists(table):
            self.switch({table: path})

    def _empty(self, table: str) -> str:
        path = f"{self.root}/tables/{table}-{uuid.uuid4().hex}"
        self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[table]).write.parquet(path)
        return path

    def create_all(self) -> None:
        """Reset: all four tables dropped and created empty, with nothing applied yet."""
        self.switch({t: self._empty(t) for t in WAREHOUSE_TABLES}, {source: None for source in self.applied})

    def ensure(self) -> DataFrame:
        """Create only the missing tables; one row per table with `created` and `row_count`."""
        missing = [t for t in WAREHOUSE_TABLES if not self.exists(t)]
        if missing:
            self.switch({t: self._empty(t) for t in missing})
        status = None
        for t in WAREHOUSE_TABLES:
            row = self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), F.lit(t in missing).alias("created"), "row_count")
            status = row if status is None else status.unionByName(row)
        return status

    def table(self, t: str) -> DataFrame:
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[t]).parquet(self.folders[t])

    def not_applied(self, rows: DataFrame, source: str, at: str) -> DataFrame:
        """Rows of a source that are later than all that was applied from it."""
        since = self.applied.get(source)
        return rows.where(F.col(at) > F.lit(since).cast("timestamp_ntz")) if since else rows

    def switch(self, folders: dict[str, str], applied: dict[str, dt.datetime | None] | None = None) -> None:
        """Make already-written folders the current tables, all in one step."""
        tables = self.folders | folders
        done = self.applied | {k: v and v.isoformat(" ") for k, v in (applied or {}).items()}
        self.current.replace({"tables": tables, "applied": done})
        self.folders, self.applied = tables, done


def attach_stored(spark: SparkSession, tables_dir: str, store: TableStore) -> Warehouse:
    """The lasting warehouse in the folder `jobmart.warehouse.dir`, where that is set, else one
    for this run.  A new one starts from the stored tables of a folder, as far as they exist."""
    lasting = spark.conf.get("jobmart.warehouse.dir", None)
    wh = Warehouse(spark, lasting) if lasting else Warehouse.fresh(spark, store)
    t = TableSource(spark, tables_dir)
    if not wh.folders:
        wh.switch({table: t.path(stored) for table, stored in STORED_AS.items() if t.exists(stored)})
    return wh


def load_warehouse(wh: Warehouse, tree: DataFrame, snapshots: DataFrame, docs: DataFrame, feed: DataFrame,
                   store: TableStore, location_load_ts: str = loads.LOCATION_LOAD_TS) -> DataFrame:
    """Load locations, then currencies and employers, then vacancies (compat).

    Extract by extract, a vacancy may only refer to currencies and employers
    whose documents were fetched by the extract's load time; because keys are
    never removed, that is the same as checking each key's first accepted fetch
    against the extract's time, which needs no loop over extracts.

    Extracts, snapshots and documents that an earlier load applied are skipped.
    """
    wh.ensure()
    feed = wh.not_applied(feed, "vacancy_feed", "load_ts")
    snapshots = wh.not_applied(snapshots, "currency_snapshots", "fetched_at")
    docs = wh.not_applied(docs, "employer_docs", "fetched_at")
    locations = loads.load_locations_df(tree, wh.table("location"), location_load_ts)
    loc_path = store.path("location")
    location_table = store.write(locations.table, "location")

    # Accepted entries and documents are written once: they give both the new
    # dimension tables and the moment each key became available to vacancies.
    cur_checked = loads.checked_currencies(snapshots)
    cur_ok = store.write(loads.accepted_currencies(cur_checked), "currency_accepted")
    emp_checked = loads.checked_employers(docs, location_table)
    emp_ok = store.write(loads.accepted_employers(emp_checked), "employer_accepted")
    currency_table = loads.currency_table(wh.table("currency"), cur_ok)
    employer_table = loads.employer_table(wh.table("employer"), emp_ok)

    emp_keys = integrity.available_keys(wh.table("employer"), "employer_rk", emp_ok, "fetched_at")
    cur_keys = integrity.available_keys(wh.table("currency"), "currency_rk", cur_ok, "fetched_at")
    loc_keys = integrity.available_keys(location_table, "location_rk")
    vac = loads.load_vacancies_df(feed, wh.table("vacancy"), emp_keys, cur_keys, loc_keys, at="load_ts")

    rejects = (
        locations.rejects.select(F.lit("area_tree").alias("source_table"), F.col("location_id").alias("natural_id"),
                                 F.lit(None).cast("timestamp_ntz").alias("at"), "reasons")
        .unionByName(loads.currency_rejects(cur_checked).select(
            F.lit("currency_snapshots").alias("source_table"), F.col("currency_id").alias("natural_id"),
            F.col("fetched_at").alias("at"), "reasons"))
        .unionByName(integrity.rejected(emp_checked).select(
            F.lit("employer_docs").alias("source_table"), F.col("employer_id").alias("natural_id"),
            F.col("fetched_at").alias("at"), "reasons"))
        .unionByName(vac.rejects.select(F.lit("vacancy_feed").alias("source_table"), F.col("id").alias("natural_id"),
                                        F.col("load_ts").alias("at"), "reasons"))
        .withColumn("reason", F.explode("reasons"))
        .drop("reasons")
    )
    store.write(currency_table, "currency")
    store.write(employer_table, "employer")
    history = store.write(vac.history, "vacancy")
    store.write(rejects, "rejects")
    latest = feed.select(F.lit("vacancy_feed").alias("source"), F.col("load_ts").alias("at"))
    latest = latest.unionByName(snapshots.select(F.lit("currency_snapshots").alias("source"), F.col("fetched_at").alias("at")))
    latest = latest.unionByName(docs.select(F.lit("employer_docs").alias("source"), F.col("fetched_at").alias("at")))
    applied = {r["source"]: r["at"] for r in latest.groupBy("source").agg(F.max("at").alias("at")).collect() if r["at"]}
    wh.switch({"location": loc_path, **{t: store.path(t) for t in ("currency", "employer", "vacancy")}}, applied)
    return history


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions that a load added (`new` for an unknown vacancy, else `changed`) or `closed`."""
    key = ["vacancy_rk", "valid_from_dttm"]
    held = before.select(*key, F.col("valid_to_dttm").alias("_before"))
    touched = after.join(held, key, "left").where(
        F.col("_before").isNull() | ((F.col("_before") == F.lit(OPEN_END)) & (F.col("valid_to_dttm") != F.lit(OPEN_END))))
    known = before.select("vacancy_rk").distinct().withColumn("_known", F.lit(True))
    change = F.when(F.col("_before").isNotNull(), "closed").when(F.col("_known"), "changed").otherwise("new")
    return touched.join(known, "vacancy_rk", "left").select(*key, "valid_to_dttm", change.alias("change"), "vacancy_name", "vacancy_url")


# --- jobs ------------------------------------------------------------------------------------


def warehouse_ensure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_job(spark, "warehouse_ensure")
    return attach_stored(spark, tables_dir, store).ensure()


def warehouse_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    store = TableStore.for_job(spark, "warehouse_load")
    wh = attach_stored(spark, tables_dir, store)
    return load_warehouse(wh, t("area_tree"), t("currency_snapshots"), t("employer_docs"), t("vacancy_feed"), store)


def warehouse_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after dropping all tables, creating them empty and loading everything saved."""
    t = TableSource(spark, tables_dir)
    store = TableStore.for_job(spark, "warehouse_rebuild")
    wh = attach_stored(spark, tables_dir, store)
    wh.create_all()
    return load_warehouse(wh, t("area_tree"), t("currency_snapshots"), t("employer_docs"), t("vacancy_feed"), store)


def warehouse_next_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the run over `vacancy_feed_next` changes in the warehouse that the run before left."""
    t = TableSource(spark, tables_dir)
    tree, snapshots, docs, feed = (t(n) for n in ("area_tree", "currency_snapshots", "employer_docs", "vacancy_feed"))
    first, second = TableStore.for_job(spark, "warehouse_first_run"), TableStore.for_job(spark, "warehouse_next_run")
    saved = F.col("fetched_at") <= feed.agg(F.max("load_ts")).scalar()
    wh = attach_stored(spark, tables_dir, first)
    before = load_warehouse(wh, tree, snapshots.where(saved), docs.where(saved), feed, first)
    after = load_warehouse(Warehouse(spark, wh.root), tree, snapshots, docs, t("vacancy_feed_next"), second)
    return second.write(changes_between(before, after), "changes")


def load_from_api_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    store = TableStore.for_job(spark, "load_from_api_responses")
    responses = t("api_responses")
    typed = {
        "tree": store.write(api.as_area_tree(responses), "area_tree"),
        "snapshots": store.write(api.as_currency_snapshots(responses), "currency_snapshots"),
        "docs": store.write(api.as_employer_docs(responses), "employer_docs"),
        "feed": store.write(api.as_vacancy_feed(responses), "vacancy_feed"),
    }
    wh = attach_stored(spark, tables_dir, store)
    return load_warehouse(wh, typed["tree"], typed["snapshots"], typed["docs"], typed["feed"], store)


REPORTS = {
    "vacancies_per_employer": lambda wh: reports.vacancies_per_employer(wh.table("vacancy"), wh.table("employer")),
    "all_vacancies": lambda wh: reports.all_vacancies(wh.table("vacancy"), wh.table("employer"), wh.table("currency")),
    "avg_salary": lambda wh: reports.avg_salary(wh.table("vacancy"), wh.table("currency")),
    "above_avg_salary": lambda wh: reports.above_avg_salary(wh.table("vacancy"), wh.table("currency")),
    "keyword_search": lambda wh: reports.keyword_search(wh.table("vacancy"), "analyst"),
}


def daily_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole load, then the five reports written beside it; returns one row per
    report with its row count and where it was written."""
    t = TableSource(spark, tables_dir)
    store = TableStore.for_job(spark, "daily_run")
    wh = attach_stored(spark, tables_dir, store)
    load_warehouse(wh, t("area_tree"), t("currency_snapshots"), t("employer_docs"), t("vacancy_feed"), store)
    rows = []
    for name, build in REPORTS.items():
        out = store.write(build(wh), f"report_{name}")
        rows.append(out.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count", F.lit(store.path(f"report_{name}")).alias("path")))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def cascade_delete(location_dim: DataFrame, employer_dim: DataFrame, hist: DataFrame,
                   location_ids: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows a cascading delete of the given locations removes, each with its blockers
    (vacancy versions referring to it), and the two tables as they would be after.
    Children of a removed location are not removed."""
    locs = location_dim.where(F.col("location_id").isin(list(location_ids)))
    loc_keys = locs.select(F.col("location_rk").alias("rk")).distinct()
    emps = employer_dim.join(loc_keys.withColumnRenamed("rk", "location_rk"), "location_rk", "left_semi")
    removed = locs.select(F.lit("location").alias("table_name"), F.col("location_rk").alias("rk")).unionByName(
        emps.select(F.lit("employer").alias("table_name"), F.col("employer_rk").alias("rk"))
    )
    refs = hist.select(F.explode(F.array_distinct(F.array("location_rk", "employer_rk"))).alias("rk")).where(
        F.col("rk").isNotNull()
    )
    blockers = refs.join(removed.select("rk").distinct(), "rk", "left_semi").groupBy("rk").agg(
        F.count(F.lit(1)).alias("blockers")
    )
    judged = removed.join(blockers, "rk", "left").select(
        "table_name", "rk", F.coalesce(F.col("blockers"), F.lit(0)).cast("bigint").alias("blockers")
    )
    return (
        judged,
        location_dim.join(loc_keys.withColumnRenamed("rk", "location_rk"), "location_rk", "left_anti"),
        employer_dim.join(emps.select("employer_rk"), "employer_rk", "left_anti"),
    )


def cascade_delete_job(spark: SparkSession, tables_dir: str, location_ids=("1000",)) -> DataFrame:
    t = TableSource(spark, tables_dir)
    store = TableStore.for_job(spark, "cascade_delete")
    judged, locations_after, employers_after = cascade_delete(
        t("location_dim"), t("employer_dim"), t("vacancy_hist"), list(location_ids)
    )
    judged = store.write(judged, "removal_check")
    total = judged.agg(F.coalesce(F.sum("blockers"), F.lit(0))).collect()[0][0]
    status = "refused" if total > 0 else "deleted"
    if status == "deleted":
        store.write(locations_after, "location")
        store.write(employers_after, "employer")
    return judged.withColumn("status", F.lit(status))


DEFAULT_ADHOC = """
SELECT 'location' AS table_name, count(*) AS row_count FROM location
UNION ALL SELECT 'currency', count(*) FROM currency
UNION ALL SELECT 'employer', count(*) FROM employer
UNION ALL SELECT 'vacancy', count(*) FROM vacancy
"""


def adhoc_sql(spark: SparkSession, tables_dir: str, query: str = DEFAULT_ADHOC, args: dict | None = None) -> DataFrame:
    """Run Spark SQL over the warehouse tables, named location, currency, employer and
    vacancy (the stored table names work too).  Values belong in `args`, bound as
    parameters, never pasted into the text.  The names live in a session of their own, so
    the caller's temporary views stay as they are."""
    own = spark.newSession()
    t = TableSource(own, tables_dir)
    for table, stored in STORED_AS.items():
        df = t(stored)
        df.createOrReplaceTempView(table)
        df.createOrReplaceTempView(stored)
    return own.sql(query, args=args) if args else own.sql(query)
