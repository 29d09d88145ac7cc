"""Market trends against plain Python over the same rows."""

import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from jobmart.plans import dimensions, trends


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def whole_number(text):
    text = (text or "").strip()
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2**31 else None


def mean(values):
    return int((sum(values) / len(values)).quantize(Decimal(1), ROUND_HALF_UP)) if values else None


def plain_pay(spark, tables):
    """Net pay by (extract, id), one feed row at a time."""
    rates = [r for r in dimensions.currency_rate_history_job(spark, tables).collect()]
    pay = {}
    for r in rows_of(tables, "vacancy_feed"):
        if r["id"] is None:
            continue
        s, net = r["salary"] or {}, None
        low, high = whole_number(s.get("from")), whole_number(s.get("to"))
        low, high = high if low is None else low, low if high is None else high
        known = [x for x in rates if x.currency_id == s.get("currency") and x.fetched_at <= r["load_ts"]]
        if low is not None and known:
            rate = max(known, key=lambda x: x.fetched_at).currency_rub_rate
            net = Decimal(int((low + high) / 2)) * rate * (1 if s["gross"] is False else Decimal("0.87"))
        held = pay.get((r["load_ts"], r["id"]))
        pay[r["load_ts"], r["id"]] = max((x for x in (held, net) if x is not None), default=None)
    return pay


def words(text):
    plain = (text or "").replace("<highlighttext>", "").replace("</highlighttext>", "").lower()
    return set(re.findall(r"(?:[^\W_]|[̀-ͯ])+", plain))


def test_pay_by_extract_and_by_skill(spark, tables):
    pay = plain_pay(spark, tables)
    extracts = {r["load_ts"] for r in rows_of(tables, "vacancy_feed")}
    expected = []
    for at in extracts:
        own = [net for (t, _), net in pay.items() if t == at]
        expected.append((at, len(own), sum(n is not None for n in own), mean([n for n in own if n is not None])))
    got = [tuple(r) for r in trends.net_pay_trend_job(spark, tables).collect()]
    assert sorted(got) == sorted(expected)

    latest = {}
    for (at, i), net in sorted(pay.items()):
        if net is not None:
            latest[i] = at, net
    having = {i: set() for i in latest}
    for r in rows_of(tables, "vacancy_feed"):
        if r["id"] in latest and latest[r["id"]][0] == r["load_ts"]:
            having[r["id"]] |= words(r["snippet"]["requirement"])
    expected = []
    for word in set().union(*having.values()):
        with_, without = ([latest[i][1] for i in having if (word in having[i]) == has] for has in (True, False))
        expected.append((word, len(with_), mean(with_), len(without), mean(without)))
    assert sorted(map(tuple, trends.skill_pay_job(spark, tables).collect()), key=str) == sorted(expected, key=str)


def test_a_rate_counts_from_its_fetch_on(spark):
    # Made-up extracts before, at and after the first rate.
    feed = spark.sql("""SELECT CAST(t AS timestamp_ntz) AS load_ts, id, named_struct('from', '100', 'to', '', 'currency', 'USD', 'gross', false) AS salary
                        FROM VALUES ('2024-01-01', 'a'), ('2024-01-02', 'a'), ('2024-01-05', 'a'), ('2024-01-05', 'a'), ('2024-01-06', NULL) AS v(t, id)""")
    snapshots = spark.sql("""SELECT CAST(t AS timestamp_ntz) AS fetched_at, array(named_struct('code', 'USD', 'name', 'n', 'rate', r)) AS currency
                             FROM VALUES ('2024-01-02', '0.5'), ('2024-01-04', '0.25') AS v(t, r)""")
    got = sorted((r.load_ts.day, r.n_vacancies, r.n_paid, r.avg_net) for r in trends.net_pay_trend(feed, snapshots).collect())
    assert got == [(1, 1, 0, None), (2, 1, 1, 200), (5, 1, 1, 400), (6, 0, 0, None)]


def test_skills_by_month(spark, tables):
    asking, everyone = {}, {}
    for r in rows_of(tables, "vacancy_feed"):
        if r["id"] is not None and r["snippet"]["requirement"] is not None:
            month = r["load_ts"].date().replace(day=1)
            everyone.setdefault(month, set()).add(r["id"])
            for w in words(r["snippet"]["requirement"]):
                asking.setdefault((month, w), set()).add(r["id"])
    expected = [(m, w, len(ids), len(ids) / len(everyone[m])) for (m, w), ids in asking.items()]
    assert sorted(map(tuple, trends.skill_demand_monthly_job(spark, tables).collect())) == sorted(expected)


def plain_reposts(feed):
    """Every vacancy compared with every other."""
    spans, ads = {}, {}
    for r in feed:
        if r["id"] is None:
            continue
        first, last = spans.get(r["id"], (r["load_ts"],) * 2)
        spans[r["id"]] = min(first, r["load_ts"]), max(last, r["load_ts"])
        ad = (r["employer"] or {}).get("id"), (r["area"] or {}).get("id"), r["name"] and re.sub(" +", " ", r["name"]).strip(" ").upper()
        ads.setdefault(r["id"], set())
        if None not in ad:
            ads[r["id"]].add(ad)
    out = []
    for b, (first, _) in spans.items():
        earlier = [(spans[a][1], a) for a in spans if spans[a][1] < first and ads[a] & ads[b]]
        if earlier:
            last = max(t for t, _ in earlier)
            out.append((b, first, min(a for t, a in earlier if t == last), last))
    return sorted(out)


def test_reposts_equal_a_comparison_of_all_pairs(spark, data_root, sf001):
    for folder in (sf001, os.path.join(data_root, "odd")):
        expected = plain_reposts(rows_of(folder, "vacancy_feed"))
        assert sorted(map(tuple, trends.vacancy_reposts_job(spark, folder).collect())) == expected and expected
    # Made-up ads of one employer that all say the same, each listed for one or two extracts.
    feed = spark.sql("""SELECT TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(int(id % 30 + d)) AS load_ts, string(id) AS id, named_struct('id', '1') AS employer,
                        named_struct('id', '2') AS area, concat('  Cook', repeat(' ', int(id % 3) + 1), 'a ') AS name FROM range(300), (SELECT explode(array(0, 1)) AS d)""")
    assert sorted(map(tuple, trends.vacancy_reposts(feed).collect())) == plain_reposts([r.asDict(recursive=True) for r in feed.collect()])
