"""The set-based history loads against a row-at-a-time simulation."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from jobmart.functions import audit_date, surrogate_key
from jobmart.operators import scd2
from jobmart.plans import loads
from jobmart.schemas import VACANCY, VACANCY_COLUMNS
from jobmart.sources import TableSource
from tests import bruteforce


def _dicts(path, cols="*"):
    con = duckdb.connect()
    rel = con.execute(f"SELECT {cols} FROM read_parquet('{path}')")
    names = [d[0] for d in rel.description]
    return [dict(zip(names, r)) for r in rel.fetchall()]


def _keys(path, col):
    return {r[col] for r in _dicts(path, col)}


def _expected(tables_dir, strict):
    def p(n):
        return os.path.join(tables_dir, f"{n}.parquet")

    feed = _dicts(p("vacancy_feed"))
    hist = _dicts(p("vacancy_hist"))
    return bruteforce.load_history(
        feed, hist, _keys(p("employer_dim"), "employer_rk"), _keys(p("currency_dim"), "currency_rk"),
        _keys(p("location_dim"), "location_rk"), strict=strict,
    )


def _actual(spark, tables_dir, strict):
    t = TableSource(spark, tables_dir)
    emp, cur, loc = loads.stored_keys(t)
    load = loads.load_vacancies_df(t("vacancy_feed"), t("vacancy_hist"), emp, cur, loc, strict=strict)
    return [r.asDict() for r in load.history.collect()]


def _canon(rows):
    return sorted(tuple((c, r[c]) for c in VACANCY_COLUMNS) for r in rows)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_load_matches_row_by_row(spark, data_root, folder, strict):
    tables_dir = os.path.join(data_root, folder)
    exp = _canon(_expected(tables_dir, strict))
    act = _canon(_actual(spark, tables_dir, strict))
    assert len(act) == len(exp)
    assert act == exp


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_load_matches_row_by_row(spark, data_root, folder):
    import tempfile

    from jobmart.plans.warehouse import attach_stored, load_warehouse
    from jobmart.storage import TableStore

    tables_dir = os.path.join(data_root, folder)
    def p(n):
        return os.path.join(tables_dir, f"{n}.parquet")

    loc_keys = bruteforce.location_keys_after_load(_dicts(p("area_tree")), _dicts(p("location_dim")))
    cur = bruteforce.keys_at(_keys(p("currency_dim"), "currency_rk"),
                             bruteforce.first_valid_currency(_dicts(p("currency_snapshots"))))
    emp = bruteforce.keys_at(_keys(p("employer_dim"), "employer_rk"),
                             bruteforce.first_valid_employer(_dicts(p("employer_docs")), loc_keys))
    exp = bruteforce.load_history(_dicts(p("vacancy_feed")), _dicts(p("vacancy_hist")), emp, cur, loc_keys)

    t = TableSource(spark, tables_dir)
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobmart-whole-"))
    wh = attach_stored(spark, tables_dir, store)
    got = load_warehouse(wh, t("area_tree"), t("currency_snapshots"), t("employer_docs"), t("vacancy_feed"), store)
    assert _canon([r.asDict() for r in got.collect()]) == _canon(exp)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_per_load_match_row_by_row(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    def p(n):
        return os.path.join(tables_dir, f"{n}.parquet")

    stats = {}
    bruteforce.load_history(
        _dicts(p("vacancy_feed")), _dicts(p("vacancy_hist")), _keys(p("employer_dim"), "employer_rk"),
        _keys(p("currency_dim"), "currency_rk"), _keys(p("location_dim"), "location_rk"), stats=stats,
    )
    exp = sorted((ts, s["rows_in"], s["rows_rejected"], s["versions_inserted"], s["versions_closed"], s["keys_new"])
                 for ts, s in stats.items())
    got = sorted(tuple(r) for r in loads.vacancy_changes_per_load_job(spark, tables_dir).collect())
    assert got == exp


def _sent(spark, rows):
    """Made-up accepted rows of one vacancy, from (load_ts, search_text, page, position, employer)."""
    row = {"vacancy_id": "1", "source": "HH", "vacancy_name": "Analyst", "vacancy_url": "u"}
    schema = "load_ts timestamp_ntz, search_text string, page int, position int, employer_rk string"
    df = spark.createDataFrame(rows, schema).withColumns({c: F.lit(v) for c, v in row.items()})
    df = df.withColumns({"vacancy_rk": surrogate_key("vacancy_id"), "processed_dt": audit_date("load_ts")})
    rest = [f for f in VACANCY.fields if f.name not in df.columns and not f.name.startswith("valid_")]
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in rest})


def test_repeats_keep_the_first_time_and_place(spark):
    early, late = dt.datetime(1969, 3, 31, 2, 30, 0, 1), dt.datetime(2024, 3, 31, 3)
    low, high = -2**31, 2**31 - 1
    rows = [(late, "a", None, None, "x"), (early, "a", high, low, "x"), (early, "a", high, high, "x"),
            (late, "b", 1, 0, "x"), (late, "b", 0, high, "x"), (late, "b", 0, None, "y"), (late, "b", None, 5, "y")]
    got = {tuple(r) for r in scd2.without_repeats(_sent(spark, rows)).select(
        "load_ts", "search_text", "page", "position", "employer_rk").collect()}
    assert got == {(early, "a", high, low, "x"), (late, "b", 0, high, "x"), (late, "b", None, 5, "y")}


def test_the_feed_is_not_sorted_before_it_is_reduced(spark):
    plan = scd2.without_repeats(_sent(spark, [(dt.datetime(2024, 3, 1), "a", 0, 0, "x")]))._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "Sort" not in plan.split("== Physical Plan ==")[1]


def test_the_feeds_ids_are_shuffled_in_the_place_of_their_keys(spark):
    sent = _sent(spark, [(dt.datetime(2024, 3, 1), "a", 0, 0, None)]).withColumns(
        {"_employer_id": F.lit("7"), "_currency": F.lit(None).cast("string"), "_area_id": F.lit("9")})
    sent = sent.withColumns({"employer_rk": surrogate_key("_employer_id"), "location_rk": surrogate_key("_area_id")})
    keys = ["employer_rk", "currency_rk", "location_rk"]
    result = scd2.apply_compat(spark.createDataFrame(sent.limit(0).collect(), VACANCY), sent, sent.select("load_ts")).history
    assert result.select(*keys).collect() == sent.select(*keys).collect()
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.find("md5(") < plan.find("RepartitionByExpression")


def test_strict_load_shuffles_feed_rows_twice_and_keeps_every_change(spark):
    first, second = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    sent = _sent(spark, [(first, "a", 0, 0, "x"), (first, "a", 0, 0, "x"), (first, "a", 0, 1, "y"), (first, "a", None, 2, "y"),
                         (first, "b", 0, 0, "x"), (second, "a", 0, 0, "x"), (second, "a", 0, 1, None), (second, "a", 0, 1, None)])
    sent = spark.createDataFrame(sent.collect(), sent.schema)  # columns instead of literals, as in a stored feed
    starts = {"x": dt.datetime(2024, 2, 2), "w": dt.datetime(2024, 2, 1), "y": None}
    stored = spark.createDataFrame([{**sent.first().asDict(), "employer_rk": e, "valid_from_dttm": at} for e, at in starts.items()], VACANCY)
    result = scd2.apply_strict(stored, sent).history
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    us = dt.timedelta(microseconds=1)
    got = sorted(((r["valid_from_dttm"], r["employer_rk"]) for r in result.collect()), key=str)
    assert got == sorted([(None, "y"), (starts["w"], "w"), (starts["x"], "x"), (first, "y"), (first + us, "x"),
                          (first + 2 * us, "y"), (first + 3 * us, "x"), (second, None)], key=str)


def test_strict_load_shuffles_ids_and_orders_rows_of_one_place_by_key(spark):
    sent = _sent(spark, [(dt.datetime(2024, 3, 1), "a", 0, 0, str(n)) for n in range(6)])
    sent = sent.withColumnRenamed("employer_rk", "_employer_id").withColumn("employer_rk", surrogate_key("_employer_id"))
    result = scd2.apply_strict(spark.createDataFrame([], VACANCY), sent).history
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "md5(" not in plan[plan.rindex("RepartitionByExpression"):]
    keys = [r[0] for r in result.orderBy("valid_from_dttm").select("employer_rk").collect()]
    assert keys == sorted(r[0] for r in sent.select("employer_rk").collect())
