"""Rules of the stored warehouse, restoring lost versions, undoing loads and employer moves."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.operators import versions
from jobmart.plans import constraints, reports
from jobmart.sources import TableSource

T = [dt.datetime(2024, 2, d, 6) for d in range(1, 20)]
OPEN = dt.datetime(9999, 12, 31)


def version(key, start, end=OPEN, employer="e1", currency=None, location="l1", name="n"):
    """A made-up version of a vacancy."""
    return (T[0].date(), start, end, "HH", "1", key, name, "u", None, None, employer, currency, location, None)


def history(spark, rows):
    return spark.createDataFrame(rows, schemas.VACANCY)


def dims(spark):
    return [spark.createDataFrame([(k,)], f"{name}_rk string") for name, k in (("employer", "e1"), ("currency", "c1"), ("location", "l1"))]


def test_restoring_adds_what_is_lost_and_names_every_reason(spark):
    stored = history(spark, [version("a", T[1]), version("b", T[1], name="new")])
    backup = history(spark, [
        version("a", T[1]), version("b", T[1]), version("a", T[2], T[3]), version(None, T[1]), version(None, T[1]), version("c", None),
        version("d", T[1], employer="gone"), version("e", T[1], currency="gone", location="gone"), version("f", T[1], employer=None, location=None),
        version("g", T[1], employer="gone", name="a"), version("g", T[1], name="b"), version("g", T[1], name="b"), version("g", T[1], name="c"),
    ]).select(*sorted(set(schemas.VACANCY_COLUMNS) - {"vacancy_url"}))
    stored = stored.withColumn("vacancy_url", F.lit(None).cast("string"))
    added, refused = constraints.restore_versions(backup, stored, *dims(spark))
    assert sorted((r.vacancy_rk, r.valid_from_dttm, r.valid_to_dttm, r.vacancy_name, r.vacancy_url) for r in added.collect()) == [
        ("a", T[2], T[3], "n", None), ("f", T[1], OPEN, "n", None), ("g", T[1], OPEN, "b", None)]
    assert sorted((r.vacancy_rk or "", r.vacancy_name, *r.reasons) for r in refused.collect()) == [
        ("", "n", "missing_key"), ("", "n", "missing_key"), ("a", "n", "copy"), ("b", "n", "conflict"), ("c", "n", "missing_key"),
        ("d", "n", "unknown_employer"), ("e", "n", "unknown_currency", "unknown_location"),
        ("g", "a", "conflict", "unknown_employer"), ("g", "b", "copy"), ("g", "c", "conflict")]
    again, _ = constraints.restore_versions(backup, stored.unionByName(added), *dims(spark))
    assert again.count() == 0


def test_restoring_keeps_every_stored_row(spark, sf0001):
    before = {str(r) for r in TableSource(spark, sf0001)("vacancy_hist").collect()}
    after = [str(r) for r in constraints.vacancy_history_restore_job(spark, sf0001).collect()]
    assert before < set(after) and len(after) == len(set(after))


def plain_audit(tables):
    out = {}
    for name, rows in tables.items():
        rules = constraints.RULES[name]
        keys = [tuple(r[k] for k in rules["primary_key"]) for r in rows]
        out[name, "primary_key", ",".join(rules["primary_key"])] = len(rows), sum(None in k or keys.count(k) > 1 for k in keys)
        for c, target in rules["foreign_key"].items():
            known = {r[f"{target}_rk"] for r in tables[target]}
            out[name, "foreign_key", c] = len(rows), sum(r[c] is not None and r[c] not in known for r in rows)
        for c, most in rules["length"].items():
            out[name, "length", c] = len(rows), sum(len(r[c] or "") > most for r in rows)
    return out


def audited(df):
    return {(r.table_name, r.kind, r.column_name): (r.n_rows, r.n_bad) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_audit_equals_a_plain_count(spark, data_root, folder):
    stored = {"location": "location_dim", "currency": "currency_dim", "employer": "employer_dim", "vacancy": "vacancy_hist", "vacancy_backup": "vacancy_hist_prev"}
    tables = {n: pq.read_table(os.path.join(data_root, folder, f"{t}.parquet")).to_pylist() for n, t in stored.items()}
    df = constraints.warehouse_constraint_audit_job(spark, os.path.join(data_root, folder))
    got = audited(df)
    assert got == plain_audit(tables) and len(got) == 32
    assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 5  # each table once


def test_the_audit_finds_broken_rows(spark):
    empty = {n: spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS[n]) for n in ("location", "currency", "employer")}
    rows = [version("a", T[1]), version("a", T[1], name="x" * 101), version(None, T[1]), version("b", None, location=None), version("a", T[2], name="y" * 100)]
    tables = empty | {"vacancy": history(spark, rows), "vacancy_backup": history(spark, [])}
    got = audited(constraints.constraint_audit(tables))
    assert {k[1:]: v for k, v in got.items() if k[0] == "vacancy" and v[1]} == {
        ("primary_key", "vacancy_rk,valid_from_dttm"): (5, 4), ("foreign_key", "employer_rk"): (5, 5), ("foreign_key", "location_rk"): (5, 4),
        ("length", "vacancy_name"): (5, 1)}
    assert got["vacancy_backup", "primary_key", "vacancy_rk,valid_from_dttm"] == (0, 0)


def test_undoing_loads(spark):
    moment = str(T[5])
    hist = history(spark, [version("a", T[1], T[5]), version("a", T[5], T[6]), version("a", T[6]), version("b", T[7]), version("c", T[1]), version("c", T[2], T[8])])
    once = versions.undo_since(hist, moment)
    got = sorted((r.vacancy_rk, r.valid_from_dttm, r.valid_to_dttm) for r in once.collect())
    assert got == [("a", T[1], T[5]), ("a", T[5], OPEN), ("c", T[1], OPEN), ("c", T[2], OPEN)]
    for other in (versions.undo_since(once, moment), versions.undo_since(versions.undo_since(hist, str(T[6])), moment)):
        assert sorted(map(str, other.collect())) == sorted(map(str, once.collect()))


def test_moving_away_and_back_gives_two_moves(spark):
    second = dt.timedelta(seconds=1)
    strict = history(spark, [version("a", T[1], employer="x"), version("a", T[2], employer="y"), version("a", T[3], employer="y", name="m"),
                             version("a", T[4], employer="x"), version("b", T[1], employer="z")])
    compat = history(spark, [version("a", T[1], employer="x"), version("a", T[2] + second, employer="y"), version("a", T[3], employer="y"),
                             version("a", T[4] - second + dt.timedelta(microseconds=1), employer="x"), version("a", T[4], employer="y")])
    got = sorted(map(tuple, versions.employer_moves(strict, compat).collect()))
    assert got == [("a", T[2], "x", "y", False), ("a", T[4], "y", "x", True)]


def test_held_out_pay_stays_out_of_the_estimate(spark, sf001):
    t = TableSource(spark, sf001)
    hist, currency, location = t("vacancy_hist"), t("currency_dim"), t("location_dim")
    held_out = F.substring(F.md5("vacancy_rk"), 1, 1) < "4"
    other = hist.withColumn("vacancy_sal_to", F.when(held_out, F.col("vacancy_sal_to") + 77_000).otherwise(F.col("vacancy_sal_to")))
    first, second = ({(r.vacancy_rk, r.valid_from_dttm): r for r in reports.imputation_accuracy(h, currency, location).collect()} for h in (hist, other))
    assert first and {k: r.estimate for k, r in first.items()} == pytest.approx({k: r.estimate for k, r in second.items()})
    assert any(r.actual != second[k].actual for k, r in first.items())
    assert sum(r.abs_error for r in first.values()) <= 1.5 * sum(r.baseline_error for r in first.values())
