"""The lasting warehouse: creating, switching and reloading its tables, cascading deletes, ad-hoc SQL."""

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.plans import loads, warehouse
from jobmart.plans.warehouse import Warehouse, cascade_delete
from jobmart.sources import TableSource
from jobmart.storage import CurrentTables, TableStore


def rows_of(df):
    return sorted(map(str, df.collect()))


def md5(x):
    return hashlib.md5(("HH" + x).encode()).hexdigest()


def test_ensure_creates_only_missing_tables(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobmart-wh-"))
    wh = Warehouse.fresh(spark, store)
    wh.attach("vacancy", os.path.join(sf0001, "vacancy_hist.parquet"))
    stored_rows = wh.table("vacancy").count()
    got = {r.table_name: (r.created, r.row_count) for r in wh.ensure().collect()}
    assert got == {"location": (True, 0), "currency": (True, 0), "employer": (True, 0),
                   "vacancy": (False, stored_rows)}
    # A second call finds everything and changes nothing.
    again = {r.table_name: (r.created, r.row_count) for r in wh.ensure().collect()}
    assert all(not created for created, _ in again.values()) and again["vacancy"][1] == stored_rows
    assert wh.table("currency").schema == schemas.CURRENCY


def _dims(spark):
    # Made-up warehouse rows: two locations, three employers, two vacancy versions.
    t = dt.datetime(2024, 2, 1)
    loc = spark.createDataFrame(
        [(t, t.date(), "HH", "LVL2", i, md5(i), f"L{i}", "1", md5("1")) for i in ("10", "11")], schemas.LOCATION)
    emp = spark.createDataFrame(
        [(t, t.date(), "HH", e, md5(e), f"E{e}", "None", md5(a)) for e, a in (("1", "10"), ("2", "10"), ("3", "11"))],
        schemas.EMPLOYER)
    return loc, emp


def _hist(spark, employer, location):
    t = dt.datetime(2024, 2, 1)
    return spark.createDataFrame(
        [(t.date(), t, dt.datetime(9999, 12, 31), "HH", "500", md5("500"), "n", "u", None, None,
          md5(employer), None, md5(location), None)], schemas.VACANCY)


def test_cascade_delete_refused_when_versions_refer(spark):
    loc, emp = _dims(spark)
    judged, _, _ = cascade_delete(loc, emp, _hist(spark, "2", "11"), ["10"])
    rows = {(r.table_name, r.rk): r.blockers for r in judged.collect()}
    assert rows == {("location", md5("10")): 0, ("employer", md5("1")): 0, ("employer", md5("2")): 1}


def test_cascade_delete_removes_location_and_its_employers(spark):
    loc, emp = _dims(spark)
    judged, loc_after, emp_after = cascade_delete(loc, emp, _hist(spark, "3", "11"), ["10"])
    assert judged.agg(F.sum("blockers")).collect()[0][0] == 0
    assert [r.location_id for r in loc_after.collect()] == ["11"]
    assert [r.employer_id for r in emp_after.collect()] == ["3"]


def test_adhoc_sql_binds_parameters(spark, sf0001):
    # An apostrophe in a bound value is data, never SQL.
    q = "SELECT count(*) AS n FROM vacancy WHERE vacancy_name = :name OR vacancy_name = :other"
    n = warehouse.adhoc_sql(spark, sf0001, q, args={"name": "o'x", "other": "nothing"}).collect()[0].n
    assert n == 0
    counts = {r.table_name: r.row_count for r in warehouse.adhoc_sql(spark, sf0001).collect()}
    assert counts["vacancy"] == spark.read.parquet(os.path.join(sf0001, "vacancy_hist.parquet")).count()


def test_tables_switch_together_and_outlast_the_run(spark, sf0001, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobmart-wh-"))
    wh = warehouse.attach_stored(spark, sf0001, store)
    before = dict(wh.folders)
    t = TableSource(spark, sf0001)
    inputs = [t(n) for n in ("area_tree", "currency_snapshots", "employer_docs", "vacancy_feed")]

    def fails(*_):
        raise OSError("made up for the test: the disk is full")

    with monkeypatch.context() as m:
        m.setattr(CurrentTables, "replace", fails)
        with pytest.raises(OSError):
            warehouse.load_warehouse(wh, *inputs, TableStore(spark, store.path("failed")))
    reopened = Warehouse(spark, wh.root)
    assert reopened.folders == before and not reopened.applied
    history = warehouse.load_warehouse(reopened, *inputs, TableStore(spark, store.path("run")))
    last = Warehouse(spark, wh.root)
    assert rows_of(last.table("vacancy")) == rows_of(history) and not set(last.folders.values()) & set(before.values())


def test_a_writer_that_comes_too_late_fails(spark, monkeypatch):
    current = CurrentTables(spark, tempfile.mkdtemp(prefix="jobmart-wh-"))
    assert current.read() == {}
    current.replace({"tables": {"location": "a"}})
    monkeypatch.setattr(current, "_last", lambda: 0)
    with pytest.raises(RuntimeError):
        current.replace({"tables": {"location": "b"}})
    monkeypatch.undo()
    assert current.read() == {"tables": {"location": "a"}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_rebuild_and_later_loads_equal_one_rebuild(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    t = TableSource(spark, tables)
    tree, snapshots, docs, feed = (t(n) for n in ("area_tree", "currency_snapshots", "employer_docs", "vacancy_feed"))
    whole = rows_of(warehouse.warehouse_rebuild_job(spark, tables))
    until = F.lit("2024-03-20 12:00:00").cast("timestamp_ntz")
    root = tempfile.mkdtemp(prefix="jobmart-wh-")
    wh = warehouse.attach_stored(spark, tables, TableStore(spark, root))
    wh.create_all()
    assert [wh.table(n).count() for n in wh.folders] == [0] * 4
    first = warehouse.load_warehouse(wh, tree, snapshots.where(F.col("fetched_at") <= until), docs.where(F.col("fetched_at") <= until),
                                     feed.where(F.col("load_ts") <= until), TableStore(spark, f"{root}/1"))
    assert 0 < first.count() < len(whole)
    for run in "23":  # the third run has nothing left to apply
        history = warehouse.load_warehouse(Warehouse(spark, wh.root), tree, snapshots, docs, feed, TableStore(spark, f"{root}/{run}"))
        assert rows_of(history) == whole


def test_the_next_run_reports_what_changed(spark, sf0001):
    t = TableSource(spark, sf0001)
    changes = {(r.vacancy_rk, r.valid_from_dttm): r for r in warehouse.warehouse_next_run_job(spark, sf0001).collect()}
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobmart-wh-"))
    wh = warehouse.attach_stored(spark, sf0001, store)
    snapshots, docs, tree = t("currency_snapshots"), t("employer_docs"), t("area_tree")
    together = warehouse.load_warehouse(wh, tree, snapshots, docs, t("vacancy_feed").unionByName(t("vacancy_feed_next")), store)
    after = {(r.vacancy_rk, r.valid_from_dttm): r for r in together.collect()}
    first_new = t("vacancy_feed_next").agg(F.min("load_ts")).first()[0]
    added = {k for k in after if k[1] >= first_new}
    older = {k for k, _ in after if _ < first_new}
    assert {k for k, r in changes.items() if r.change != "closed"} == added
    assert all((r.change == "new") == (k[0] not in older) for k, r in changes.items() if k in added)
    closed = {k for k, r in after.items() if k not in added and r.valid_to_dttm >= first_new and r.valid_to_dttm.year < 9999}
    assert {k for k, r in changes.items() if r.change == "closed"} == closed
    assert all(r.valid_to_dttm == after[k].valid_to_dttm for k, r in changes.items())


def test_nothing_stays_behind_in_the_session(spark, sf0001):
    spark.range(1).createOrReplaceTempView("location")
    databases = spark.catalog.listDatabases()
    warehouse.adhoc_sql(spark, sf0001).collect()
    loads.load_vacancies_job(spark, sf0001)
    assert spark.table("location").columns == ["id"] and spark.catalog.listDatabases() == databases
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    spark.catalog.dropTempView("location")
