"""Hand-worked loads and version changes on tiny made-up inputs."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.plans import loads, reports
from jobmart.plans.warehouse import Warehouse, load_warehouse
from jobmart.operators import integrity
from jobmart.storage import TableStore

T0 = dt.datetime(2024, 3, 1, 6, 0)


def area(i, parent, name, children=()):
    return {"id": i, "parent_id": parent, "name": name, "areas": list(children)}


def item(i, name, emp, ar, sal=None, pos=0, ts=T0, page=0, url=None):
    return {
        "load_ts": ts, "search_text": "Developer", "page": page, "position": pos, "id": i, "name": name,
        "alternate_url": url or f"https://jobs.example/v/{i}", "salary": sal,
        "employer": {"id": emp, "name": None} if emp is not None else None,
        "area": {"id": ar, "name": None} if ar is not None else None,
        "published_at": ts, "snippet": {"requirement": None, "responsibility": None}, "ingested_at": ts,
    }


def sal(lo, hi, cur, gross):
    return {"from": lo, "to": hi, "currency": cur, "gross": gross}


@pytest.fixture(scope="module")
def golden(spark):
    # Made-up payloads: one area tree, one dictionary, five employers, eight items.
    tree = spark.createDataFrame(
        [area("1", None, "Northland", [
            area("10", "1", "Capital"),
            area("11", "1", "Lake Region", [{"id": "110", "parent_id": "11", "name": "Laketown",
                                             "areas": [{"id": "1100", "parent_id": "110", "name": "Old Quarter"}]}]),
        ])],
        schemas.AREA_TREE,
    )
    snaps = spark.createDataFrame(
        [{"fetched_at": T0 - dt.timedelta(hours=1), "currency": [
            {"code": "RUR", "name": "Rouble", "rate": "1.0"}, {"code": "USD", "name": "Dollar", "rate": "0.0125"},
            {"code": "KZT", "name": "Tenge", "rate": "5.6"}, {"code": "TNY", "name": "Tiny", "rate": "250.0"},
            {"code": "BIG", "name": "Big", "rate": "0.001"}, {"code": "ZRO", "name": "Zero", "rate": "0.0"}]}],
        schemas.CURRENCY_SNAPSHOTS,
    )
    fetched = T0 - dt.timedelta(hours=1)
    docs = spark.createDataFrame(
        [{"fetched_at": fetched, "id": "1", "name": "Acme", "site_url": "https://acme.example", "area": {"id": "10"}},
         {"fetched_at": fetched, "id": "2", "name": "Borealis", "site_url": None, "area": {"id": "110"}},
         {"fetched_at": fetched, "id": "3", "name": "Acme", "site_url": "", "area": {"id": "11"}},
         {"fetched_at": fetched, "id": "4", "name": "Idle", "site_url": "https://idle.example", "area": {"id": "10"}},
         {"fetched_at": fetched, "id": "5", "name": "Deep", "site_url": "https://deep.example", "area": {"id": "1100"}}],
        schemas.EMPLOYER_DOCS,
    )
    feed = spark.createDataFrame(
        [item("101", "Data Analyst", "1", "10", sal("100000", "150001", "RUR", False), 0),
         item("102", "Python Developer", "1", "10", sal("2000", None, "USD", True), 1),
         item("103", "SQL ANALYST", "2", "110", sal(None, "500000", "KZT", None), 2),
         item("104", "Аналитик", "2", "110", None, 3),
         item("105", "QA_Lead", "3", "11", None, 4),
         item("106", "Intern", "3", "11", sal("50000", "50000", None, False), 5),
         item("107", "Courier", "1", "1100", None, 6),
         item("101", "Data Analyst", "1", "10", sal("100000", "150001", "RUR", False), 7)],
        schemas.VACANCY_FEED,
    )
    store = TableStore(spark, tempfile.mkdtemp(prefix="jobmart-golden-"))
    wh = Warehouse.fresh(spark, store)
    hist = load_warehouse(wh, tree, snaps, docs, feed, store, "2024-03-01 05:00:00")
    return wh, hist


def test_golden_dimensions(golden):
    wh, _ = golden
    locs = {r.location_id: (r.location_lvl, r.parent_location_id) for r in wh.table("location").collect()}
    assert locs == {"1": ("LVL1", "None"), "10": ("LVL2", "1"), "11": ("LVL2", "1"), "110": ("LVL3", "11")}
    rates = {r.currency_id: r.currency_rub_rate for r in wh.table("currency").collect()}
    assert rates == {"RUR": Decimal("1.00"), "USD": Decimal("80.00"), "KZT": Decimal("0.18"), "TNY": Decimal("0.00")}
    emps = {r.employer_id: r.employer_url for r in wh.table("employer").collect()}
    assert sorted(emps) == ["1", "2", "3", "4"] and emps["2"] == "None" and emps["3"] == ""


def test_golden_history(golden):
    _, hist = golden
    rows = hist.collect()
    assert sorted(r.vacancy_id for r in rows) == ["101", "102", "103", "104", "105", "106"]
    assert all(r.valid_to_dttm == dt.datetime(9999, 12, 31) for r in rows)


def test_golden_reports(spark, golden):
    wh, hist = golden
    v, e, c = wh.table("vacancy"), wh.table("employer"), wh.table("currency")
    assert [tuple(r) for r in reports.vacancies_per_employer(v, e).collect()] == [("Acme", 4), ("Borealis", 2)]
    order = [r.vacancy_url.rsplit("/", 1)[1] for r in reports.all_vacancies(v, e, c).collect()]
    assert order == ["106", "101", "103", "102", "105", "104"]
    assert reports.avg_salary(v, c).collect()[0].avg_sal == 114167
    above = {(r.vacancy_name, r.avg_rub_sal_net) for r in reports.above_avg_salary(v, c).collect()}
    assert above == {("Data Analyst", 125000), ("Python Developer", 139200)}
    pay = {r.vacancy_rk: r.net_pay_rounded for r in reports.net_pay_per_version(v, c).collect()}
    assert sorted(x for x in pay.values() if x is not None) == [78300, 125000, 139200]

    def names(df):
        return sorted(r.vacancy_name for r in df.collect())

    assert names(reports.keyword_search(v, "analyst")) == ["Data Analyst", "SQL ANALYST"]
    assert names(reports.keyword_search(v, "АНАЛИТИК")) == ["Аналитик"]
    assert len(names(reports.keyword_search(v, ""))) == 6
    assert len(names(reports.keyword_search(v, "_"))) == 6
    assert names(reports.keyword_search_literal(v, "_")) == ["QA_Lead"]
    assert names(reports.keyword_search(v, "o'x")) == []


# --- version-change scenarios ------------------------------------------------------------------

STATES = {
    "A": ("Analyst", "1"),
    "B": ("Analyst II", "1"),
    "C": ("Analyst III", "1"),
    "A'": ("Analyst", "2"),
    "A?": ("Analyst", "99"),  # an employer that is not stored
}


def _run(spark, loads_spec, strict):
    rows = []
    for n, batch in enumerate(loads_spec):
        ts = T0 + dt.timedelta(days=n)
        # Another vacancy in every extract, so an extract without the tracked key still exists.
        rows.append(item("900", "Filler", "1", "10", None, 99, ts))
        for pos, s in enumerate(batch):
            name, emp = STATES[s]
            rows.append(item("500", name, emp, "10", sal("100", "200", "RUR", False), pos, ts))
    feed = spark.createDataFrame(rows, schemas.VACANCY_FEED)
    empty_hist = spark.createDataFrame([], schemas.VACANCY)
    def keys(col, ids):
        df = spark.createDataFrame([(i,) for i in ids], f"{col} string")
        return integrity.available_keys(df.select(F.md5(F.concat(F.lit("HH"), col)).alias(col)), col)

    load = loads.load_vacancies_df(
        feed, empty_hist, keys("employer_rk", ["1", "2"]), keys("currency_rk", ["RUR"]), keys("location_rk", ["10"]),
        strict=strict,
    )
    versions = load.history.where(F.col("vacancy_id") == "500").orderBy("valid_from_dttm").collect()
    inv = {v: k for k, v in STATES.items()}
    out = []
    for r in versions:
        emp = "1" if r.employer_rk == F_md5("1") else "2"
        label = inv[(r.vacancy_name, emp)]
        out.append(label + ("*" if r.valid_to_dttm == dt.datetime(9999, 12, 31) else ""))
    rejects = load.rejects.where(F.col("id") == "500").count()
    return " ".join(out), rejects


def F_md5(x):
    import hashlib

    return hashlib.md5(("HH" + x).encode()).hexdigest()


SCENARIOS = [
    ("H1", [["A"], ["A"]], "A*", "A*"),
    ("H2", [["A"], ["B"]], "A B*", "A B*"),
    ("H3", [["A"], ["B"], ["A"]], "A B*", "A B A*"),
    ("H4", [["A"], ["B", "C"]], "A* B C*", "A B C*"),
    ("H5", [["A"], ["A'"]], "A*", "A A'*"),
    ("H6", [["A"], []], "A*", "A*"),
    ("H7", [["A", "B", "A"]], "A B*", "A B A*"),
]


@pytest.mark.parametrize("name,spec,compat,strict", SCENARIOS, ids=[s[0] for s in SCENARIOS])
def test_version_scenarios(spark, name, spec, compat, strict):
    assert _run(spark, spec, False)[0] == compat
    assert _run(spark, spec, True)[0] == strict


def test_refused_row_does_not_hide_a_later_valid_one(spark):
    got, rejects = _run(spark, [["A?", "A"]], False)
    assert got == "A*" and rejects == 1


# --- dimension scenarios ------------------------------------------------------------------------

def _docs(spark, rows):
    return spark.createDataFrame(
        [{"fetched_at": T0 + dt.timedelta(hours=h), "id": i, "name": n, "site_url": u, "area": {"id": a}}
         for h, i, n, u, a in rows], schemas.EMPLOYER_DOCS)


def _stored_employer(spark):
    return spark.createDataFrame(
        [{"processed_dttm": dt.datetime(2024, 2, 1), "processed_dt": dt.date(2024, 2, 1), "source": "HH",
          "employer_id": "1", "employer_rk": F_md5("1"), "employer_name": "Acme", "employer_url": "https://a.example",
          "location_rk": F_md5("10")},
         {"processed_dttm": dt.datetime(2024, 2, 1), "processed_dt": dt.date(2024, 2, 1), "source": "HH",
          "employer_id": "7", "employer_rk": F_md5("7"), "employer_name": "Kept", "employer_url": "None",
          "location_rk": F_md5("10")}], schemas.EMPLOYER)


def _locations(spark):
    return spark.createDataFrame([(F_md5("10"),), (F_md5("11"),)], "location_rk string")


def _by_id(df):
    return {r.employer_id: r for r in df.collect()}


@pytest.mark.parametrize("strict", [False, True])
def test_identical_employer_reloaded(spark, strict):
    got = _by_id(loads.load_employers_df(_docs(spark, [(1, "1", "Acme", "https://a.example", "10")]),
                                         _stored_employer(spark), _locations(spark), strict).table)
    stamp = got["1"].processed_dttm
    assert stamp == (dt.datetime(2024, 2, 1) if strict else T0 + dt.timedelta(hours=1))
    assert got["7"].employer_name == "Kept"


@pytest.mark.parametrize("strict", [False, True])
def test_same_employer_twice_last_wins_and_null_url(spark, strict):
    docs = _docs(spark, [(1, "1", "Acme Old", "https://a.example", "10"), (2, "1", "Acme New", None, "11")])
    got = _by_id(loads.load_employers_df(docs, _stored_employer(spark), _locations(spark), strict).table)
    assert got["1"].employer_name == "Acme New"
    assert got["1"].employer_url == (None if strict else "None")
    assert got["1"].location_rk == F_md5("11")


@pytest.mark.parametrize("strict", [False, True])
def test_location_renamed_and_moved(spark, strict):
    stored = spark.createDataFrame(
        [{"processed_dttm": dt.datetime(2024, 2, 1), "processed_dt": dt.date(2024, 2, 1), "source": "HH",
          "location_lvl": "LVL2", "location_id": "10", "location_rk": F_md5("10"), "location_name": "Old Name",
          "parent_location_id": "1", "parent_location_rk": F_md5("1")}], schemas.LOCATION)
    tree = spark.createDataFrame([area("2", None, "Root Two", [area("10", "2", "New Name")])], schemas.AREA_TREE)
    got = {r.location_id: r for r in loads.load_locations_df(tree, stored, strict=strict).table.collect()}
    assert got["10"].location_name == "New Name"
    assert got["10"].parent_location_id == ("2" if strict else "1")
    assert got["2"].parent_location_id == (None if strict else "None")
