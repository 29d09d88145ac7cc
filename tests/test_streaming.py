"""Streaming jobs equal their batch counterparts, however the input is split
into batches, and after a stop and restart."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobmart.plans import api as api_jobs, loads
from jobmart.sources import TableSource
from jobmart.storage import CurrentTables
from jobmart.streaming import jobs
from tests.support import spark_rows


def _land(df, order_col, n_files, folder):
    """Write rows as `n_files` files in arrival order, each file a later slice."""
    bucket = F.ntile(n_files).over(Window.orderBy(order_col))
    rows = df.withColumn("_f", bucket)
    paths = []
    for i in range(1, n_files + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        rows.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _landing(spark, small, table, order_col, n):
    base = tempfile.mkdtemp(prefix="jobmart-stream-")
    src = os.path.join(base, "landing")
    os.makedirs(src)
    df = TableSource(spark, small)(table)
    _land(df, order_col, n, src)
    return base, src


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_refresh_equals_batch_load(spark, data_root, folder):
    small = os.path.join(data_root, folder)
    base, src = _landing(spark, small, "vacancy_feed", "ingested_at", 4)
    got = jobs.incremental_refresh(spark, src, small, f"{base}/out", f"{base}/ck", files_per_batch=1)
    t = TableSource(spark, small)
    emp, cur, loc = loads.stored_keys(t)
    exp = loads.load_vacancies_df(t("vacancy_feed"), t("vacancy_hist"), emp, cur, loc).history
    _same(got, exp)


def test_incremental_refresh_survives_restart(spark, small):
    base = tempfile.mkdtemp(prefix="jobmart-stream-")
    staged = os.path.join(base, "staged")
    os.makedirs(staged)
    src = os.path.join(base, "landing")
    os.makedirs(src)
    feed = TableSource(spark, small)("vacancy_feed")
    parts = _land(feed, "ingested_at", 3, staged)
    # First run sees two files; the third lands after the stop.
    for p in parts[:2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    jobs.incremental_refresh(spark, src, small, f"{base}/out", f"{base}/ck", files_per_batch=1)
    os.rename(parts[2], os.path.join(src, os.path.basename(parts[2])))
    got = jobs.incremental_refresh(spark, src, small, f"{base}/out", f"{base}/ck", files_per_batch=1)
    t = TableSource(spark, small)
    emp, cur, loc = loads.stored_keys(t)
    exp = loads.load_vacancies_df(feed, t("vacancy_hist"), emp, cur, loc).history
    _same(got, exp)


def test_stream_vacancy_rejects_equal_batch(spark, small):
    base, src = _landing(spark, small, "vacancy_feed", "ingested_at", 3)
    got = jobs.stream_vacancy_rejects(spark, src, small, f"{base}/out", f"{base}/ck", files_per_batch=1)
    exp = loads.vacancy_rejects_job(spark, small)
    _same(got, exp)


def test_stream_extract_counts(spark, small):
    base, src = _landing(spark, small, "vacancy_feed", "ingested_at", 3)
    got = jobs.stream_extract_counts(spark, src, f"{base}/out", f"{base}/ck", files_per_batch=1)
    feed = TableSource(spark, small)("vacancy_feed")
    late = F.col("ingested_at") > F.col("load_ts") + F.expr("INTERVAL 24 HOURS")
    exp = feed.groupBy("load_ts", "search_text").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("vacancies"),
        F.count(F.when(late, 1)).alias("late_rows"))
    _same(got, exp)


def test_stream_new_vacancies(spark, small):
    base, src = _landing(spark, small, "vacancy_feed", "ingested_at", 3)
    got = jobs.stream_new_vacancies(spark, src, f"{base}/out", f"{base}/ck", files_per_batch=1)
    feed = TableSource(spark, small)("vacancy_feed").where(F.col("id").isNotNull())
    order = F.struct("ingested_at", "load_ts", "search_text", "page", "position")
    exp = feed.groupBy("id").agg(
        F.min("ingested_at"), F.min("load_ts"),
        F.min_by(F.struct("name", F.col("employer.id"), F.col("area.id")), order).alias("f"),
    ).select("id", "min(ingested_at)", "min(load_ts)", "f.*")
    _same(got, exp)
    announced = spark.read.parquet(f"{base}/out/announcements")
    assert announced.count() == announced.select("id").distinct().count() == exp.count()


def test_stream_currency_rates_equal_batch(spark, small):
    base, src = _landing(spark, small, "currency_snapshots", F.desc("fetched_at"), 4)
    got = jobs.stream_currency_rates(spark, src, small, f"{base}/out", f"{base}/ck", files_per_batch=1)
    exp = loads.load_currencies_df(TableSource(spark, small)("currency_snapshots"), TableSource(spark, small)("currency_dim")).table
    _same(got, exp)


def test_stream_employer_upserts_equal_batch(spark, small):
    base, src = _landing(spark, small, "employer_docs", F.desc("fetched_at"), 4)
    got = jobs.stream_employer_upserts(spark, src, small, f"{base}/out", f"{base}/ck", files_per_batch=1)
    t = TableSource(spark, small)
    exp = loads.load_employers_df(t("employer_docs"), t("employer_dim"), t("location_dim")).table
    _same(got, exp)


def test_stream_api_decode_equals_batch(spark, small):
    base, src = _landing(spark, small, "api_responses", "fetched_at", 3)
    got = jobs.stream_api_decode(spark, src, f"{base}/out", f"{base}/ck", files_per_batch=1)
    exp = api_jobs.decode_api_responses_job(spark, small)
    _same(got, exp)


def test_incremental_refresh_with_extracts_arriving_out_of_order(spark, small):
    # Newest extracts land first, so older extracts arrive late and force rebuilds.
    base, src = _landing(spark, small, "vacancy_feed", F.desc("load_ts"), 3)
    got = jobs.incremental_refresh(spark, src, small, f"{base}/out", f"{base}/ck", files_per_batch=1)
    t = TableSource(spark, small)
    emp, cur, loc = loads.stored_keys(t)
    exp = loads.load_vacancies_df(t("vacancy_feed"), t("vacancy_hist"), emp, cur, loc).history
    _same(got, exp)


def test_a_small_batch_reads_and_writes_its_own_buckets_only(spark, small):
    base = tempfile.mkdtemp(prefix="jobmart-stream-")
    feed = TableSource(spark, small)("vacancy_feed")
    last = feed.agg(F.max("load_ts")).first()[0]
    accepted = loads.accepted_vacancies(loads.checked_vacancies(feed, *loads.stored_keys(TableSource(spark, small))))
    ids = accepted.where(F.col("load_ts") == F.lit(last)).agg(F.min("vacancy_id")).first()[0]
    later = feed.where((F.col("load_ts") == F.lit(last)) & (F.col("id") == ids)).withColumn("name", F.lit("A title made up for this test"))
    feed.coalesce(1).write.parquet(f"{base}/landing/a")
    run = lambda: jobs.incremental_refresh(spark, f"{base}/landing", small, f"{base}/out", f"{base}/ck", n_buckets=8)
    run()
    current = CurrentTables(spark, f"{base}/out")
    before = current.read()
    later.coalesce(1).write.parquet(f"{base}/landing/b")
    own = later.select(F.pmod(F.xxhash64(F.md5(F.concat(F.lit("HH"), "id"))), F.lit(8)).cast("string")).first()[0]
    # What the batch must not read is no Parquet any more.
    for name in ("stored", "arrivals"):
        for path in glob.glob(f"{base}/out/{name}/part=*/bucket=*/*.parquet"):
            if f"/bucket={own}/" not in path:
                with open(path, "w") as f:
                    f.write("unreadable")
    got = run()
    after = current.read()
    assert [b for b in after["history"] if after["history"][b] != before["history"][b]] == [own]
    exp = loads.load_vacancies_df(feed.unionByName(later), TableSource(spark, small)("vacancy_hist"), *loads.stored_keys(TableSource(spark, small))).history
    _same(got, exp)


def _assert_one_batch(spark, small, table, order_col, run, *checkpoints):
    """Runs a job over three waiting files and checks that it took them as one batch."""
    base, src = _landing(spark, small, table, order_col, 3)
    run(src, f"{base}/out", f"{base}/ck")
    for c in checkpoints:
        assert [f for f in os.listdir(f"{base}/ck/{c}/offsets") if f.isdigit()] == ["0"]


def test_refresh_takes_waiting_files_as_one_batch(spark, small):
    run = lambda src, out, ck: jobs.incremental_refresh(spark, src, small, out, ck)
    _assert_one_batch(spark, small, "vacancy_feed", "ingested_at", run, ".")


def test_new_vacancies_takes_waiting_files_as_one_batch(spark, small):
    run = lambda src, out, ck: jobs.stream_new_vacancies(spark, src, out, ck)
    _assert_one_batch(spark, small, "vacancy_feed", "ingested_at", run, "announce", "firsts")


def test_rejects_takes_waiting_files_as_one_batch(spark, small):
    run = lambda src, out, ck: jobs.stream_vacancy_rejects(spark, src, small, out, ck)
    _assert_one_batch(spark, small, "vacancy_feed", "ingested_at", run, ".")


def test_employer_upserts_takes_waiting_files_as_one_batch(spark, small):
    run = lambda src, out, ck: jobs.stream_employer_upserts(spark, src, small, out, ck)
    _assert_one_batch(spark, small, "employer_docs", "fetched_at", run, "rejects", "table")


def test_extract_counts_takes_waiting_files_as_one_batch(spark, small):
    run = lambda src, out, ck: jobs.stream_extract_counts(spark, src, out, ck)
    _assert_one_batch(spark, small, "vacancy_feed", "ingested_at", run, ".")
