"""Loads: raw payloads into the warehouse tables, with quarantine of bad rows.

Each load validates first, so a refused row never hides a later valid one, then
merges into the stored table with set operations: one aggregation per batch and
one join with the stored rows, whatever the number of extracts or documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobmart.config import (
    CURRENCY_NAME_MAX,
    EMPLOYER_NAME_MAX,
    EMPLOYER_URL_MAX,
    LOCATION_NAME_MAX,
    NULL_TEXT,
    SOURCE_TAG,
    VACANCY_NAME_MAX,
    VACANCY_URL_MAX,
)
from jobmart.functions import audit_date, cut_trailing_spaces, ntz
from jobmart.operators import integrity, scd1, scd2, staging
from jobmart.schemas import (
    CURRENCY_COLUMNS,
    EMPLOYER_COLUMNS,
    LOCATION_COLUMNS,
    TRACKED_COMPAT,
)
from jobmart.sources import TableSource
from jobmart.storage import TableStore

LOCATION_LOAD_TS = "2024-03-01 05:00:00"


@dataclass
class LoadResult:
    table: DataFrame
    rejects: DataFrame


# --- locations -------------------------------------------------------------------------------


def load_locations_df(tree: DataFrame, stored: DataFrame, load_ts: str = LOCATION_LOAD_TS,
                      strict: bool = False) -> LoadResult:
    """Flatten the area tree and upsert it into the location table.

    compat: a new key is inserted from its first visit; a stored or revisited key
    only takes the name and stamps of its last visit; NULL texts become 'None'.
    strict: NULLs stay NULL, name, level and parent all follow the last visit,
    and a key whose last visit matches its stored row keeps its stamps.
    """
    nodes = staging.flatten_area_tree(tree)
    checked = integrity.check_locations(staging.map_area_nodes(nodes, compat=not strict))
    ok = integrity.accepted(checked).withColumns(
        {
            "location_name": cut_trailing_spaces("location_name", LOCATION_NAME_MAX),
            "processed_dttm": ntz(load_ts),
            "processed_dt": audit_date(ntz(load_ts)),
            "source": F.lit(SOURCE_TAG),
        }
    )
    stamps = ["processed_dttm", "processed_dt"]
    if strict:
        compared = ["location_name", "location_lvl", "parent_location_id", "parent_location_rk"]
        update = compared + stamps
        batch = scd1.reduce_arrivals(ok, "location_rk", ["visit"], ["source", "location_id"], update)
        table = scd1.merge(stored, batch, "location_rk", LOCATION_COLUMNS, update, keep_stamps_if_equal=compared)
    else:
        update = ["location_name"] + stamps
        first = [c for c in LOCATION_COLUMNS if c not in update and c != "location_rk"]
        batch = scd1.reduce_arrivals(ok, "location_rk", ["visit"], first, update)
        table = scd1.merge(stored, batch, "location_rk", LOCATION_COLUMNS, update)
    rejects = integrity.rejected(checked).select(
        "visit", "location_lvl", "location_id", "location_name", "parent_location_id", "reasons"
    )
    return LoadResult(table, rejects)


# --- currencies ------------------------------------------------------------------------------


def checked_currencies(snapshots: DataFrame, strict: bool = False) -> DataFrame:
    """Dictionary entries mapped to currency columns, with `reasons`."""
    scale, digits = (8, 10) if strict else (2, 3)
    entries = staging.explode_currency_snapshots(snapshots)
    return integrity.check_currencies(staging.map_currency_entries(entries, scale, digits), digits)


def accepted_currencies(checked: DataFrame) -> DataFrame:
    return integrity.accepted(checked).withColumns(
        {
            "currency_name": cut_trailing_spaces("currency_name", CURRENCY_NAME_MAX),
            "processed_dttm": F.col("fetched_at"),
        }
    )


def currency_table(stored: DataFrame, ok: DataFrame, strict: bool = False) -> DataFrame:
    """The currency table after applying accepted entries in (fetched_at, position) order."""
    scale, digits = (8, 10) if strict else (2, 3)
    stamps = ["processed_dttm", "processed_dt"]
    update = ["currency_name", "currency_rub_rate"] + stamps
    order = ["fetched_at", "position"]
    stored = stored.withColumn("currency_rub_rate", F.col("currency_rub_rate").cast(f"decimal({scale + digits},{scale})"))
    batch = scd1.reduce_arrivals(ok, "currency_rk", order, ["source", "currency_id"], update)
    compared = ["currency_name", "currency_rub_rate"] if strict else None
    return scd1.merge(stored, batch, "currency_rk", CURRENCY_COLUMNS, update, keep_stamps_if_equal=compared)


def currency_rejects(checked: DataFrame) -> DataFrame:
    return integrity.rejected(checked).select(
        "fetched_at", "position", "currency_id", "currency_name", "rate_text", "reasons"
    )


def load_currencies_df(snapshots: DataFrame, stored: DataFrame, strict: bool = False) -> LoadResult:
    """Apply every dictionary snapshot, in fetch order and array order.

    compat stores roubles per unit at two decimals and refreshes the stamps of
    every key it sees; strict keeps eight decimals and leaves a key whose latest
    entry matches its stored row untouched.
    """
    checked = checked_currencies(snapshots, strict)
    return LoadResult(currency_table(stored, accepted_currencies(checked), strict), currency_rejects(checked))


# --- employers -------------------------------------------------------------------------------


def checked_employers(docs: DataFrame, locations: DataFrame, strict: bool = False) -> DataFrame:
    """Mapped employer documents with `reasons`, and the order they apply in."""
    mapped = staging.map_employer_docs(docs).withColumn(
        "_order", F.struct("fetched_at", "employer_name", "employer_url", "_area_id")
    )
    keys = integrity.available_keys(locations, "location_rk")
    return integrity.check_employers(mapped, keys)


def accepted_employers(checked: DataFrame, strict: bool = False) -> DataFrame:
    ok = integrity.accepted(checked)
    name, url = F.col("employer_name"), F.col("employer_url")
    if not strict:
        name, url = F.coalesce(name, F.lit(NULL_TEXT)), F.coalesce(url, F.lit(NULL_TEXT))
    return ok.withColumns(
        {
            "employer_name": cut_trailing_spaces(name, EMPLOYER_NAME_MAX),
            "employer_url": cut_trailing_spaces(url, EMPLOYER_URL_MAX),
            "processed_dttm": F.col("fetched_at"),
        }
    )


def employer_table(stored: DataFrame, ok: DataFrame, strict: bool = False) -> DataFrame:
    """The employer table after applying accepted documents, last document per key winning."""
    compared = ["employer_name", "employer_url", "location_rk"]
    update = compared + ["processed_dttm", "processed_dt"]
    batch = scd1.reduce_arrivals(ok, "employer_rk", ["_order"], ["source", "employer_id"], update)
    return scd1.merge(
        stored, batch, "employer_rk", EMPLOYER_COLUMNS, update,
        keep_stamps_if_equal=compared if strict else None,
    )


def employer_rejects(checked: DataFrame) -> DataFrame:
    return integrity.rejected(checked).select(
        "fetched_at", "employer_id", "employer_name", "employer_url", F.col("_area_id").alias("area_id"), "reasons"
    )


def load_employers_df(docs: DataFrame, stored: DataFrame, locations: DataFrame,
                      strict: bool = False) -> LoadResult:
    """Apply employer documents in (fetched_at, name, site_url, area id) order.

    A document whose area is not a stored location is refused.  compat stores a
    NULL name or site as 'None' and refreshes stamps of every key seen; strict
    keeps NULLs and leaves unchanged keys' stamps alone.
    """
    checked = checked_employers(docs, locations, strict)
    return LoadResult(employer_table(stored, accepted_employers(checked, strict), strict), employer_rejects(checked))


# --- vacancies -------------------------------------------------------------------------------


def checked_vacancies(feed: DataFrame, employers: DataFrame, currencies: DataFrame, locations: DataFrame,
                      at: str | None = None) -> DataFrame:
    """Mapped feed rows with `reasons`; the dimension arguments come from
    `integrity.available_keys` (with `at`, a key must be available by that time)."""
    return integrity.check_vacancies(staging.map_vacancy_items(feed), employers, currencies, locations, at)


def accepted_vacancies(checked: DataFrame, strict: bool = False) -> DataFrame:
    ok = integrity.accepted(checked)
    name, url = F.col("vacancy_name"), F.col("vacancy_url")
    if not strict:
        name, url = F.coalesce(name, F.lit(NULL_TEXT)), F.coalesce(url, F.lit(NULL_TEXT))
    return ok.withColumns(
        {
            "vacancy_name": cut_trailing_spaces(name, VACANCY_NAME_MAX),
            "vacancy_url": cut_trailing_spaces(url, VACANCY_URL_MAX),
        }
    )


def vacancy_rejects_of(checked: DataFrame) -> DataFrame:
    return integrity.rejected(checked).select(
        "load_ts", "search_text", "page", "position", F.col("vacancy_id").alias("id"), "reasons"
    )


@dataclass
class VacancyLoad:
    history: DataFrame
    rejects: DataFrame
    checked: DataFrame
    result: scd2.Scd2Result


def vacancy_history(ok: DataFrame, history: DataFrame, extracts: DataFrame, strict: bool = False) -> scd2.Scd2Result:
    """Apply accepted rows to the history (see `scd2`); `extracts` lists every
    extract's load_ts, including extracts whose rows were all rejected."""
    return scd2.apply_strict(history, ok) if strict else scd2.apply_compat(history, ok, extracts)


def load_vacancies_df(feed: DataFrame, history: DataFrame, employers: DataFrame, currencies: DataFrame,
                      locations: DataFrame, strict: bool = False, at: str | None = None,
                      extracts: DataFrame | None = None) -> VacancyLoad:
    """Apply every extract of the feed to the versioned history (see `scd2`).

    `extracts` lists every extract's load_ts when `feed` holds only some keys'
    rows; by default the extracts are those of `feed`.
    """
    checked = checked_vacancies(feed, employers, currencies, locations, at)
    ok = accepted_vacancies(checked, strict)
    res = vacancy_history(ok, history, extracts if extracts is not None else feed.select("load_ts").distinct(), strict)
    return VacancyLoad(res.history, vacancy_rejects_of(checked), checked, res)


def changes_per_load(load: VacancyLoad, feed: DataFrame) -> DataFrame:
    """Per extract: rows in, rows rejected, versions inserted and closed, keys new."""
    extracts = feed.groupBy("load_ts").agg(F.count(F.lit(1)).alias("rows_in"))
    rejected = load.rejects.groupBy("load_ts").agg(F.count(F.lit(1)).alias("rows_rejected"))
    # A vacancy is new once: with the first version that its first extract brought.
    new = (F.col("_s") == 0) & (F.col("_ext") == F.col("_first_new")) & (F.col("valid_from_dttm") == F.col("_ext"))
    events = F.array(F.struct(F.col("_ext").alias("load_ts"), F.lit("inserted").alias("event"), new.alias("new")),
                     F.struct(F.col("_closed_by").alias("load_ts"), F.lit("closed").alias("event"), F.lit(False).alias("new")))
    changes = load.result.versions.select(F.inline(events)).where(F.col("load_ts").isNotNull()).groupBy("load_ts").agg(
        F.count_if(F.col("event") == "inserted").alias("versions_inserted"),
        F.count_if(F.col("event") == "closed").alias("versions_closed"),
        F.count_if("new").alias("keys_new"),
    )
    out = extracts.join(rejected, "load_ts", "left").join(changes, "load_ts", "left")
    return out.select(
        "load_ts",
        "rows_in",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_rejected", "versions_inserted", "versions_closed", "keys_new")],
    )


def stored_keys(t: TableSource) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        integrity.available_keys(t.stored("employer_dim"), "employer_rk"),
        integrity.available_keys(t.stored("currency_dim"), "currency_rk"),
        integrity.available_keys(t.stored("location_dim"), "location_rk"),
    )


def unseen_states(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Tracked states in the feed that no stored version holds (all versions, NULLs
    equal), with the first extract that sent each and how many rows did."""
    staged = staging.stage_vacancies(feed).where(F.col("vacancy_id").isNotNull())
    states = staged.groupBy(*TRACKED_COMPAT).agg(
        F.min("load_ts").alias("first_load_ts"), F.count(F.lit(1)).alias("n_rows")
    )
    stored = history.select(*TRACKED_COMPAT)
    cond = [states[c].eqNullSafe(stored[c]) for c in TRACKED_COMPAT]
    return states.join(stored, cond, "left_anti")


# --- jobs ------------------------------------------------------------------------------------


def stage_vacancies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_vacancies(TableSource(spark, tables_dir)("vacancy_feed"))


def stage_employers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_employers(TableSource(spark, tables_dir)("employer_docs"))


def stage_currencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_currencies(TableSource(spark, tables_dir)("currency_snapshots"))


def flatten_area_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = staging.flatten_area_tree(TableSource(spark, tables_dir)("area_tree"))
    return staging.map_area_nodes(nodes, compat=False)


def vacancy_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    emp, cur, loc = stored_keys(t)
    rejects = vacancy_rejects_of(checked_vacancies(t("vacancy_feed"), emp, cur, loc))
    return TableStore.for_job(spark, "vacancy_rejects").write(rejects, "vacancy_rejects")


def unseen_vacancy_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return unseen_states(t("vacancy_feed"), t.stored("vacancy_hist"))


def _write_load(spark: SparkSession, job: str, table: str, res: LoadResult) -> DataFrame:
    store = TableStore.for_job(spark, job)
    store.write(res.rejects, f"{table}_rejects")
    return store.write(res.table, table)


def load_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return _write_load(spark, "load_locations", "location", load_locations_df(t("area_tree"), t.stored("location_dim")))


def load_locations_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    res = load_locations_df(t("area_tree"), t.stored("location_dim"), strict=True)
    return _write_load(spark, "load_locations_strict", "location", res)


def load_currencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    res = load_currencies_df(t("currency_snapshots"), t.stored("currency_dim"))
    return _write_load(spark, "load_currencies", "currency", res)


def load_currencies_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    res = load_currencies_df(t("currency_snapshots"), t.stored("currency_dim"), strict=True)
    return _write_load(spark, "load_currencies_strict", "currency", res)


def load_employers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    res = load_employers_df(t("employer_docs"), t.stored("employer_dim"), t.stored("location_dim"))
    return _write_load(spark, "load_employers", "employer", res)


def load_employers_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    res = load_employers_df(t("employer_docs"), t.stored("employer_dim"), t.stored("location_dim"), strict=True)
    return _write_load(spark, "load_employers_strict", "employer", res)


def _vacancy_job(spark: SparkSession, tables_dir: str, strict: bool, job: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    emp, cur, loc = stored_keys(t)
    load = load_vacancies_df(t("vacancy_feed"), t.stored("vacancy_hist"), emp, cur, loc, strict=strict)
    store = TableStore.for_job(spark, job)
    store.write(load.rejects, "vacancy_rejects")
    return store.write(load.history, "vacancy")


def load_vacancies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vacancy_job(spark, tables_dir, False, "load_vacancies")


def load_vacancies_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vacancy_job(spark, tables_dir, True, "load_vacancies_strict")


def vacancy_changes_per_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    emp, cur, loc = stored_keys(t)
    feed = t("vacancy_feed")
    load = load_vacancies_df(feed, t.stored("vacancy_hist"), emp, cur, loc)
    return changes_per_load(load, feed)
