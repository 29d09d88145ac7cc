"""Properties of the history loads on generated feeds (made-up rows)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.operators import integrity
from jobmart.plans import loads
from jobmart.schemas import VACANCY_COLUMNS
from tests import bruteforce

T0 = dt.datetime(2024, 3, 1, 6, 0)
OPEN = dt.datetime(9999, 12, 31)

row = st.fixed_dictionaries({
    "id": st.sampled_from(["1", "2", "3"]),
    "name": st.sampled_from(["Analyst", "Developer", None]),
    "from": st.sampled_from(["100", "200", None, "1.5"]),
    "employer": st.sampled_from(["1", "2", "9"]),
    "page": st.integers(0, 1),
})
feeds = st.lists(st.lists(row, max_size=4), min_size=1, max_size=4)


def _feed_rows(extracts, offset_days=0):
    out = []
    for n, rows in enumerate(extracts):
        ts = T0 + dt.timedelta(days=n + offset_days)
        out.append({"load_ts": ts, "search_text": "s", "page": 0, "position": 999, "id": "filler", "name": "f",
                    "alternate_url": "u", "salary": None, "employer": {"id": "1", "name": None},
                    "area": {"id": "10", "name": None}, "published_at": ts, "snippet": None, "ingested_at": ts})
        for pos, r in enumerate(rows):
            out.append({"load_ts": ts, "search_text": "s", "page": r["page"], "position": pos, "id": r["id"],
                        "name": r["name"], "alternate_url": f"https://jobs.example/{r['id']}",
                        "salary": {"from": r["from"], "to": None, "currency": "RUR", "gross": True},
                        "employer": {"id": r["employer"], "name": None}, "area": {"id": "10", "name": None},
                        "published_at": ts, "snippet": None, "ingested_at": ts})
    return out


def _keys(spark, col, ids):
    df = spark.createDataFrame([(i,) for i in ids], "i string").select(bruteforce_key(F.col("i")).alias(col))
    return integrity.available_keys(df, col)


def bruteforce_key(c):
    return F.md5(F.concat(F.lit("HH"), c))


def _load(spark, feed_rows, hist_df, strict):
    feed = spark.createDataFrame(feed_rows, schemas.VACANCY_FEED)
    return loads.load_vacancies_df(feed, hist_df, _keys(spark, "employer_rk", ["1", "2"]),
                                   _keys(spark, "currency_rk", ["RUR"]), _keys(spark, "location_rk", ["10"]),
                                   strict=strict)


def _canon(rows):
    return sorted(tuple((c, r[c]) for c in VACANCY_COLUMNS) for r in rows)


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(extracts=feeds)
def test_compat_and_strict_match_row_by_row(spark, extracts):
    rows = _feed_rows(extracts)
    empty = spark.createDataFrame([], schemas.VACANCY)
    keys = ({bruteforce.md5_key(x) for x in ("1", "2")}, {bruteforce.md5_key("RUR")}, {bruteforce.md5_key("10")})
    for strict in (False, True):
        got = [r.asDict() for r in _load(spark, rows, empty, strict).history.collect()]
        exp = bruteforce.load_history(rows, [], *keys, strict=strict)
        assert _canon(got) == _canon(exp)


@SETTINGS
@given(extracts=feeds)
def test_laws(spark, extracts):
    rows = _feed_rows(extracts)
    empty = spark.createDataFrame([], schemas.VACANCY)
    first = _load(spark, rows, empty, False)
    hist = first.history.cache()
    # Accepted plus rejected rows are the whole feed.
    assert first.checked.count() == len(rows)
    # compat: loading the same rows again later adds no version.
    again = _load(spark, _feed_rows(extracts, offset_days=30), hist, False).history
    assert again.count() == hist.count()
    # strict: one open version per key and no overlaps.
    strict = _load(spark, rows, empty, True).history.collect()
    by_key = {}
    for r in strict:
        by_key.setdefault(r.vacancy_rk, []).append(r)
    for vs in by_key.values():
        vs.sort(key=lambda r: r.valid_from_dttm)
        assert sum(r.valid_to_dttm == OPEN for r in vs) == 1
        assert all(a.valid_to_dttm == b.valid_from_dttm for a, b in zip(vs, vs[1:]))
    hist.unpersist()
