"""Listings that end, extracts that lack fields and searches saved in part, against plain Python."""

import os
from datetime import datetime
from statistics import median

import pytest

from jobmart.operators import versions
from jobmart.plans import api, feed, history, loads, trends
from tests.test_trends import rows_of, whole_number

OPEN = datetime(9999, 12, 31)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_unlisted_vacancies_are_closed(spark, tables):
    extracts, last = set(), {}
    for r in rows_of(tables, "vacancy_feed"):
        extracts.add(r["load_ts"])
        last[r["id"]] = max(r["load_ts"], last.get(r["id"], r["load_ts"]))
    extracts = sorted(extracts)
    expected, closed = [], 0
    for r in loads.load_vacancies_job(spark, tables).collect():
        r = r.asDict()
        at = last.get(r["vacancy_id"])
        if r["valid_to_dttm"] == OPEN and at not in extracts[-7:]:
            r["valid_to_dttm"] = next(e for e in extracts if at is None or e > at)
            closed += 1
        expected.append(tuple(r.values()))
    got = history.close_unlisted_vacancies_job(spark, tables)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str) and closed


def test_nothing_is_closed_without_extracts(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/vacancy_hist.parquet")
    none = spark.read.parquet(f"{sf0001}/vacancy_feed.parquet").where("false")
    assert versions.close_unlisted(stored, none).exceptAll(stored.select(*versions.VACANCY_COLUMNS)).isEmpty()


def test_missing_fields_beside_the_week_before(spark, tables):
    extracts = {}
    for r in rows_of(tables, "vacancy_feed") + rows_of(tables, "vacancy_feed_next"):
        extracts.setdefault(r["load_ts"], []).append(r)
    expected = []
    for field in feed.WATCHED_FIELDS:
        outer, _, inner = field.partition(".")
        past = []
        for at in sorted(extracts):
            rows = extracts[at]
            share = sum((r[outer] if not inner else (r[outer] or {}).get(inner)) is None for r in rows) / len(rows)
            usual = [median(x) for x in zip(*past[-7:])] or [None, None]
            expected.append((at, field, len(rows), share, *usual))
            past.append((len(rows), share))
    got = sorted(map(tuple, feed.extract_field_health_job(spark, tables).collect()), key=lambda r: r[:2])
    expected.sort(key=lambda r: r[:2])
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in expected])


def test_missing_pages_of_a_search(spark):
    # Made-up responses: pages saved twice, failed and repeated, and numbers that are none.
    page = '{"items": [%s], "found": %s, "pages": %s, "page": %s}'
    rows = [
        ("text=a&page=0&area=1", 200, page % ('{"id": "1"}, {"id": "2"}', 7, 4, 0)),
        ("text=a&page=0&area=1", 200, page % ('{"id": "1"}, {"id": null}, {}', 8, 4, 0)),
        ("text=a&page=1&area=1", 403, "{}"), ("text=a&page=1&area=1", 200, page % ('{"id": "3"}', 7, 4, 1)),
        ("text=a&page=2&area=1", 429, None),
        ("page=0&per_page=5", 200, page % ("", 0, 0, 0)),
        ("text=b&page=0", 500, "{}"),
        ("text=c&page=0", 200, page % ('{"id": "1"}', '"9"', 2.5, 0)),
    ]
    responses = spark.createDataFrame(
        [(i, datetime(2024, 3, 1, i), "vacancies", *r) for i, r in enumerate(rows)],
        "response_id long, fetched_at timestamp_ntz, endpoint string, params string, status int, body string")
    got = {r.search: tuple(r)[2:] for r in api.search_coverage(responses).collect()}
    assert got == {
        "text=a&area=1": (8, 4, [2, 3], 3), "per_page=5": (0, 0, [], 0), "text=b": (None, None, None, 0), "text=c": (None, None, None, 1),
    }


def test_saved_searches_against_their_items(spark, tables):
    items = {}
    for r in api.api_vacancy_items_job(spark, tables).collect():
        items.setdefault(r.response_id, set()).add(r.id)
    usable = {r.response_id for r in api.decode_api_responses_job(spark, tables).collect() if r.ok}
    expected = {}
    for r in rows_of(tables, "api_responses"):
        if r["endpoint"] == "vacancies":
            search = "&".join(p for p in r["params"].split("&") if p.split("=")[0] != "page")
            found = expected.setdefault((r["fetched_at"].date(), search), set())
            found |= items.get(r["response_id"], set()) - {None} if r["response_id"] in usable else set()
    got = {(r.fetch_date, r.search): r.n_vacancies for r in api.search_page_coverage_job(spark, tables).collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def test_how_long_vacancies_stay_listed(spark, tables):
    rows = rows_of(tables, "vacancy_feed")
    start, end = (f(r["load_ts"] for r in rows) for f in (min, max))
    spans = {}
    for r in rows:
        if r["id"] is not None:
            first, last, pay = spans.get(r["id"], (r["load_ts"], r["load_ts"], False))
            paid = any(whole_number((r["salary"] or {}).get(b)) is not None for b in ("from", "to"))
            spans[r["id"]] = min(first, r["load_ts"]), max(last, r["load_ts"]), pay or paid
    listings = [(pay, (last.date() - first.date()).days + 1, last < end) for first, last, pay in spans.values() if first > start]
    expected = []
    for pay in (False, True):
        share = 1.0
        for days in sorted({d for p, d, ended in listings if p == pay and ended}):
            at_risk = sum(p == pay and d >= days for p, d, _ in listings)
            ended = listings.count((pay, days, True))
            share *= 1 - ended / at_risk
            expected.append((pay, days, at_risk, ended, share))
    got = sorted(map(tuple, trends.listing_survival_job(spark, tables).collect()))
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in expected])
