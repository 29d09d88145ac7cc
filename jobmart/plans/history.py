"""Jobs over the stored vacancy history: ranks, audits, repairs and point-in-time views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import versions
from jobmart.plans import loads
from jobmart.sources import TableSource
from jobmart.storage import TableStore


def _hist(spark, tables_dir):
    return TableSource(spark, tables_dir)("vacancy_hist")


def vacancy_version_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.version_rank(_hist(spark, tables_dir))


def scd2_close_previous_job(spark: SparkSession, tables_dir: str, close_ts: str = "2024-03-01 00:00:00") -> DataFrame:
    out = versions.close_second_newest(_hist(spark, tables_dir), close_ts)
    return TableStore.for_job(spark, "scd2_close_previous").write(out, "vacancy")


def repair_open_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = versions.repair_versions(_hist(spark, tables_dir))
    return TableStore.for_job(spark, "repair_open_versions").write(out, "vacancy")


def history_integrity_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.integrity_audit(_hist(spark, tables_dir))


def vacancy_as_of_job(spark: SparkSession, tables_dir: str, at: str = "2024-02-20 12:00:00") -> DataFrame:
    return versions.as_of(_hist(spark, tables_dir), at)


def salary_change_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.salary_changes(_hist(spark, tables_dir))


def vacancy_history_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between the previous snapshot of the history and the current one."""
    before = TableSource(spark, tables_dir)("vacancy_hist_prev")
    return versions.snapshot_changes(before, _hist(spark, tables_dir))


def open_vacancies_daily_job(spark: SparkSession, tables_dir: str, first_day: str = "2024-02-01",
                             last_day: str = "2024-02-29") -> DataFrame:
    return versions.open_per_day(_hist(spark, tables_dir), first_day, last_day)


def undo_loads_job(spark: SparkSession, tables_dir: str, after: str = "2024-02-22 12:00:00") -> DataFrame:
    """The history as it was at a moment, so that the loads since then can be repeated."""
    return TableStore.for_job(spark, "undo_loads").write(versions.undo_since(_hist(spark, tables_dir), after), "vacancy")


def employer_moves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies that changed employers, and whether the compat history records it."""
    t = TableSource(spark, tables_dir)
    feed = t("vacancy_feed").unionByName(t("vacancy_feed_next"))
    store, checked = TableStore.for_job(spark, "employer_moves"), loads.checked_vacancies(feed, *loads.stored_keys(t))
    stored, extracts = t.stored("vacancy_hist"), feed.select("load_ts").distinct()
    strict, compat = (
        store.write(loads.vacancy_history(loads.accepted_vacancies(checked, strict), stored, extracts, strict).history, name)
        for name, strict in (("strict", True), ("compat", False))
    )
    return versions.employer_moves(strict, compat)


def close_unlisted_vacancies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after the feed's load, without open versions of vacancies no longer listed."""
    t = TableSource(spark, tables_dir)
    store, feed = TableStore.for_job(spark, "close_unlisted_vacancies"), t("vacancy_feed")
    loaded = store.write(loads.load_vacancies_df(feed, t.stored("vacancy_hist"), *loads.stored_keys(t)).history, "loaded")
    return store.write(versions.close_unlisted(loaded, feed), "vacancy")
