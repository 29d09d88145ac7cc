"""Approximate answers stay inside their stated bounds, checked against exact ones."""

import math
import os

import pytest
from pyspark.sql import functions as F

from jobmart.plans import dimensions, feed, reports
from jobmart.sources import TableSource


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_vacancies_within_five_percent(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    est = feed.approx_distinct_vacancies_per_employer_job(spark, tables_dir)
    exact = (
        TableSource(spark, tables_dir)("vacancy_feed")
        .where(F.col("employer.id").isNotNull())
        .groupBy(F.col("employer.id").alias("employer_id"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("exact"))
    )
    rows = est.join(exact, "employer_id", "full_outer").collect()
    assert rows
    for r in rows:
        assert r.n_rows == r.rows
        assert abs(r.n_vacancies - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_quantiles_are_group_values_near_their_rank(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    t = TableSource(spark, tables_dir)
    got = {r.currency_rk: r for r in dimensions.approx_net_pay_quantiles_job(spark, tables_dir).collect()}
    pays = reports.net_pay_per_version(t("vacancy_hist"), t("currency_dim")).where(F.col("net_pay").isNotNull())
    groups = {}
    for r in pays.join(t("vacancy_hist").select("vacancy_rk", "valid_from_dttm", "currency_rk"),
                       ["vacancy_rk", "valid_from_dttm"]).collect():
        groups.setdefault(r.currency_rk, []).append(float(r.net_pay))
    assert set(got) == set(groups)
    for rk, values in groups.items():
        values.sort()
        n = len(values)
        assert got[rk].n == n
        for q, v in ((0.5, got[rk].p50), (0.9, got[rk].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v)]
            assert ranks, "the quantile must be a value of the group"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
