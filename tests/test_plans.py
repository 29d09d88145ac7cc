"""Physical-plan checks: no Python evaluation, no cartesian products, and no
single-partition exchange where the data is per-key (windows over the history,
the loads, grouped reports)."""

import os
import re

import pytest
from pyspark.sql import functions as F

from jobmart.functions import text
from jobmart.operators import integrity, scd2
from jobmart.plans import dimensions, feed, history, loads, reports
from jobmart.sources import TableSource

PER_KEY = {
    "report_vacancies_per_employer": reports.report_vacancies_per_employer,
    "report_all_vacancies": reports.report_all_vacancies,
    "salary_by_employer": reports.salary_by_employer_report,
    "vacancy_version_rank": history.vacancy_version_rank_job,
    "history_integrity_audit": history.history_integrity_audit_job,
    "salary_change_events": history.salary_change_events_job,
    "open_vacancies_daily": history.open_vacancies_daily_job,
    "vacancy_lifetimes": feed.vacancy_lifetimes_job,
    "feed_first_pages": feed.feed_first_pages_job,
    "employer_change_log": dimensions.employer_change_log_job,
    "unseen_vacancy_states": loads.unseen_vacancy_states_job,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PER_KEY))
def test_per_key_jobs_stay_partitioned(spark, sf0001, name):
    plan = _plan(PER_KEY[name](spark, sf0001))
    assert "SinglePartition" not in plan
    for word in FORBIDDEN:
        assert word not in plan


@pytest.mark.parametrize("strict", [False, True])
def test_history_load_plan(spark, sf0001, strict):
    t = TableSource(spark, sf0001)
    emp, cur, loc = loads.stored_keys(t)
    load = loads.load_vacancies_df(t("vacancy_feed"), t("vacancy_hist"), emp, cur, loc, strict=strict)
    plan = _plan(load.history)
    for word in FORBIDDEN:
        assert word not in plan
    # Only the one-row first-extract aggregate may pass through a single partition.
    assert plan.count("SinglePartition") <= (0 if strict else 1)


def test_report_scans_read_only_needed_columns(spark, sf0001):
    df = reports.report_keyword_search(spark, sf0001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(valid_to_dttm), IsNotNull(vacancy_name), EqualTo(valid_to_dttm" in plan or \
        "EqualTo(valid_to_dttm" in plan
    assert "ReadSchema: struct<valid_to_dttm:timestamp_ntz,vacancy_name:string,vacancy_url:string>" in plan


def _assert_rows_stay_in_place(spark, plan_of):
    """With feed and keys above the broadcast limit, no reference check may shuffle the feed."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        plan = plan_of()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") >= 3 and "SortMergeJoin" not in plan


def test_checking_references_shuffles_no_feed_rows(spark, sf0001):
    t = TableSource(spark, sf0001)
    _assert_rows_stay_in_place(spark, lambda: _plan(loads.checked_vacancies(t("vacancy_feed"), *loads.stored_keys(t))))


def test_doubtful_references_above_the_broadcast_limit_shuffle_no_feed_rows(spark, sf0001):
    t = TableSource(spark, sf0001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(loads.checked_vacancies(t("vacancy_feed"), *loads.stored_keys(t)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") >= 3 and "SortMergeJoin" not in plan


def test_many_doubtful_references_meet_only_rows_that_may_have_them(spark, monkeypatch):
    keys = spark.sql("SELECT 'k' || id AS key, CASE WHEN id % 7 = 0 THEN TIMESTAMP_NTZ'2024-03-03 05:00:00' END AS since FROM range(0, 3000, 2)")
    rows = spark.sql("SELECT id, CASE WHEN id % 10 > 0 THEN 'k' || id % 3000 END AS k, "
                     "TIMESTAMP_NTZ'2024-03-02 06:00:00' + make_interval(0, 0, 0, id % 3) AS load_ts FROM range(9000)")
    flagged = lambda: integrity.flag_references(rows, {"employer": ("k", keys)}, {"employer": "ok"}, "load_ts")
    at_once = sorted(map(tuple, flagged().collect()))
    monkeypatch.setattr(integrity, "FEW_REFERENCES", 10)
    assert sorted(map(tuple, flagged().collect())) == at_once
    late = lambda n, day: n % 7 == 0 and day == 2
    assert [r[-1] for r in at_once] == [
        k is None or (int(k[1:]) % 2 == 0 and not late(int(k[1:]), at.day)) for _, k, at, _ in at_once]

    found = integrity.doubtful_references(rows, {"employer": ("k", keys)}, "load_ts")
    bits = integrity.reference_filter(found, 2000).scalar()
    let_through = rows.where(integrity._may_be_held(bits, 2000, "employer", "k"))
    held = rows.join(found, F.concat(F.lit("employer:"), "k") == F.col("reference"), "left_semi")
    assert held.join(let_through, "id", "left_anti").count() == 0
    assert let_through.count() < 1.05 * held.count()


def test_a_key_available_before_its_first_use_is_not_doubtful(spark):
    keys = spark.sql("SELECT * FROM VALUES ('a', TIMESTAMP_NTZ'2024-03-01 05:00:00'), ('b', TIMESTAMP_NTZ'2024-03-03 05:00:00') t(key, since)")
    rows = spark.sql("SELECT k, TIMESTAMP_NTZ'2024-03-02 06:00:00' AS load_ts FROM VALUES ('a'), ('b'), ('c') t(k)")
    found = integrity.doubtful_references(rows, {"employer": ("k", keys)}, "load_ts")
    assert sorted((r["reference"], r["later"]) for r in found.collect()) == [("employer:b", True), ("employer:c", False)]


def test_employer_moves_check_the_references_once(spark, sf0001):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/jobmart/doubtful_references"
    runs = lambda: len(os.listdir(folder)) if os.path.isdir(folder) else 0
    before = runs()
    history.employer_moves_job(spark, sf0001)
    assert runs() == before + 1


def test_strict_load_moves_tracked_columns_once(spark, sf0001):
    t = TableSource(spark, sf0001)
    rows = loads.accepted_vacancies(loads.checked_vacancies(t("vacancy_feed"), *loads.stored_keys(t)), strict=True)
    plan = scd2.apply_strict(t("vacancy_hist"), rows).history._jdf.queryExecution().optimizedPlan().toString()
    moved = [line for line in plan.splitlines() if "AS _state#" in line and "load_ts#" in line and "search_text#" in line]
    assert moved and not any(line.split("struct(")[0].count("vacancy_url#") for line in moved)


def test_exact_duplicates_compare_only_rows_whose_hash_repeats(spark):
    rows = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-01 06:00:00' AS load_ts, 's' AS search_text, 0 AS page, 0 AS position, id, extra "
                     "FROM VALUES ('a', NULL), ('a', NULL), ('a', 'x'), (NULL, 'y'), (NULL, 'y'), ('b', NULL) t(id, extra)")
    found = feed.exact_duplicates(rows)
    assert "LeftSemi" in _plan(found)
    assert sorted((str(r["id"]), r["copies"]) for r in found.collect()) == [("None", 2), ("a", 2)]


def test_term_search_upper_cases_a_name_once_for_all_terms(spark, sf0001):
    found = feed.matching_terms(TableSource(spark, sf0001)("vacancy_feed"), "SQL, sql, Python")
    assert "lambda" not in _plan(found)
    assert found.agg({"n_terms": "max"}).first()[0] <= 2


def test_few_ranges_cover_every_character_that_upper_expands():
    assert all(re.fullmatch(text._MAY_EXPAND, c) for c in text._EXPANDING)
    assert text._MAY_EXPAND.count("-") < 20
