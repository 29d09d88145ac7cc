"""Reports on what changed: between history snapshots, between extracts, and requests
that still lack an answer.  All rows are made up for the tests."""

import datetime as dt
import json
import random
from collections import defaultdict

from jobmart.operators import versions
from jobmart.plans import api as api_jobs, feed as feed_jobs, history
from jobmart.sources import api
from jobmart.sources.tables import DECLARED

OPEN = dt.datetime(9999, 12, 31)
DAY = [dt.datetime(2024, 2, d) for d in range(1, 9)]


def _versions(spark, rows):
    full = [{"vacancy_rk": k, "valid_from_dttm": a, "valid_to_dttm": b, "vacancy_name": name} for k, a, b, name in rows]
    schema = spark.createDataFrame([], DECLARED["vacancy_hist"]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in full], schema)


def test_snapshot_changes_and_their_mirror_image(spark):
    before = _versions(spark, [
        ("same", DAY[0], OPEN, None), ("same", DAY[0], OPEN, None), ("gone", DAY[0], OPEN, "x"), ("shut", DAY[0], OPEN, "x"),
        ("name", DAY[0], OPEN, None), ("end", DAY[0], DAY[2], "x"), ("again", DAY[0], DAY[2], "x")])
    after = _versions(spark, [
        ("same", DAY[0], OPEN, None), ("shut", DAY[0], DAY[3], "x"), ("name", DAY[0], OPEN, "x"),
        ("end", DAY[0], DAY[3], "x"), ("again", DAY[0], OPEN, "x"), ("new", DAY[1], OPEN, "x")])
    there = {r.vacancy_rk: r.change for r in versions.snapshot_changes(before, after).collect()}
    assert there == {"gone": "removed", "shut": "closed", "name": "altered", "end": "altered", "again": "reopened", "new": "added"}
    back = {r.vacancy_rk: r.change for r in versions.snapshot_changes(after, before).collect()}
    mirror = {"added": "removed", "removed": "added", "closed": "reopened", "reopened": "closed", "altered": "altered"}
    assert back == {k: mirror[v] for k, v in there.items()}


def test_snapshots_of_the_stored_history(spark, sf001):
    rows = history.vacancy_history_diff_job(spark, sf001).collect()
    assert len({(r.vacancy_rk, r.valid_from_dttm) for r in rows}) == len(rows)


def test_churn_equals_set_arithmetic(spark):
    rng = random.Random(5)
    rows = [(rng.choice(DAY), rng.choice(["a", "b", None]), rng.choice(["1", "2", "3", "4", None])) for _ in range(60)]
    df = spark.createDataFrame([(t, {"id": e}, i) for t, e, i in rows], "load_ts timestamp_ntz, employer struct<id string>, id string")
    days, listed = sorted({r[0] for r in rows}), defaultdict(set)
    for t, e, i in rows:
        if e and i:
            listed[e, t].add(i)
    expected = set()
    for n in range(1, len(days)):
        for e in "ab":
            now, last = listed[e, days[n]], listed[e, days[n - 1]]
            if now | last:
                earlier = set().union(*(listed[e, d] for d in days[:n]))
                later = set().union(*(listed[e, d] for d in days[n:]))
                expected.add((days[n], e, len(now), len(now - last), len(now - earlier), len(last - now), len(last - later),
                              (len(now - last) + len(last - now)) / (len(now) + len(last))))
    assert {tuple(r) for r in feed_jobs.employer_churn(df).collect()} == expected


RESPONSE = "response_id bigint, fetched_at timestamp_ntz, endpoint string, params string, status int, body string"


def test_requests_without_a_usable_answer(spark):
    rows = [
        (1, DAY[0], "areas", "", 500, None), (2, DAY[0], "areas", "", 200, "[]"),
        (3, DAY[1], "areas", "", 200, "[]x"), (4, DAY[1], "areas", "", 429, "[]"),
        (5, DAY[1], "vacancies", "page=1", 200, "{}"),
    ]
    got = api_jobs.requests_without_answer(spark.createDataFrame(rows, RESPONSE)).collect()
    assert {tuple(r) for r in got} == {
        (DAY[1].date(), "areas", "", 2, 429, "status"), (DAY[1].date(), "vacancies", "page=1", 1, 200, "shape")}


def test_salary_bounds_stay_as_written(spark):
    tricky = json.dumps('a "from": 1.50, "to" : 2.0}')
    body = ('{"page": 0, "items": [{"id": "1", "name": %s, "salary": {"from": 1.50, "to" : 150000.0 }},'
            '{"id": "2", "salary": {"from":1e5,"to":null}}, {"id": "3", "salary": {"from": "7.0", "to": -0}}]}' % tricky)
    bad = '{"items": [{"salary": {"from": 01.5}}]}'
    responses = spark.createDataFrame([(1, DAY[0], "vacancies", "", 200, body), (2, DAY[0], "vacancies", "", 200, bad)], RESPONSE)
    got = api.vacancy_items(responses).orderBy("position").collect()
    assert [(r.salary_from, r.salary_to) for r in got] == [("1.50", "150000.0"), ("1e5", None), ("7.0", "-0")]
    assert got[0].name == json.loads(tricky)


def test_bodies_are_parsed_once(spark, sf001):
    plan = api_jobs.api_vacancy_items_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") == 1
