"""Column builders and small operators on made-up rows, odd values included."""

import datetime as dt
import hashlib
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from jobmart import functions as J
from jobmart.operators import integrity, versions
from jobmart.operators.matching import texts_containing_terms
from jobmart.sources.json_files import dictionary_entries, read_json_payloads
from jobmart import schemas
from jobmart.storage import append_aligned


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).collect()[0].x


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("1",), ("RUR",), (None,)], "id string")
    got = [r.k for r in df.select(J.surrogate_key("id").alias("k")).collect()]
    assert got == ["40cf6376a90781ac072991ed510c6b52", "bd778274c5d6fc2e6197dee580e5e2a0", None]
    assert hashlib.md5(b"HHNone").hexdigest() == "2eac83b37e9977bcd481fec5f7119372"


def test_int_parsing(spark):
    vals = [" 90000", "120000.50", "", "+5", "-7", "3000000000", "2147483647", "\t12\n", "1e3", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r.x for r in df.select(J.int_or_null("t").alias("x")).collect()]
    assert got == [90000, None, None, 5, -7, None, 2147483647, 12, None, None]


def test_midpoint_truncates_toward_zero_without_overflow(spark):
    df = spark.createDataFrame(
        [(100000, 150001), (None, 500000), (2000, None), (None, None), (2147483647, 2147483647), (-3, 0)],
        "lo int, hi int")
    got = [r.m for r in df.select(J.midpoint("lo", "hi").alias("m")).collect()]
    assert got == [125000, 500000, 2000, None, 2147483647, -1]


def test_net_pay_taxes_unknown_flags(spark):
    df = spark.createDataFrame([(2000, Decimal("80.00"), 1), (2000, Decimal("80.00"), 0), (2000, Decimal("80.00"), None)],
                               "mid bigint, rate decimal(5,2), g int")
    got = [r.p for r in df.select(J.net_pay("mid", "rate", "g").alias("p")).collect()]
    assert got == [Decimal("139200.0000"), Decimal("160000.0000"), Decimal("139200.0000")]


def test_reciprocal_rate(spark):
    vals = ["1.0", "0.0125", "5.6", "250.0", "0.001", "0", "2", "n/a", None, " 0.2 "]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r.x for r in df.select(J.reciprocal_rate(J.decimal_or_null("t")).alias("x")).collect()]
    assert got == [Decimal("1.00"), Decimal("80.00"), Decimal("0.18"), Decimal("0.00"), None, None,
                   Decimal("0.50"), None, None, Decimal("5.00")]


def test_exact_rounded_mean_near_half(spark):
    # 3 values summing to 1.5 + 3 * 0.0001 / 3 ... built so the mean sits just under and at .5
    df = spark.createDataFrame([(Decimal("4.4999"), 1), (Decimal("4.5000"), 1), (Decimal("-4.5000"), 1),
                                (Decimal("0"), 0)], "s decimal(38,4), n bigint")
    got = [r.x for r in df.select(J.exact_rounded_mean(F.col("s"), F.col("n"), 4).alias("x")).collect()]
    assert got == [4, 5, -5, None]


def test_like_pattern(spark):
    cases = [
        ("analyst", "Senior Analyst", True), ("_", "QA_Lead", True), ("_", "x", True), ("_", "", False), ("", "anything", True),
        ("qa\\_l", "QA_LEAD", True), ("qa\\_l", "QAXLEAD", False), ("100%", "100 percent", True), ("o'x", "NO'XY", True),
        ("o'x", "ox", False), ("a\\", "A\\B", True), ("a%b", "xA\nB", True), ("straße", "Hauptstraße 1", True),
        ("STRASSE", "straße", False), ("ss", "straße", False), ("ЖУК", "жук", True), ("\u1fb3", "\u1fbc", True),
    ]
    for keyword, text, hit in cases:
        row = spark.createDataFrame([(text,)], "t string").select(J.matches_like("t", keyword).alias("m")).first()
        assert row.m is hit, (keyword, text)


def test_split_terms_and_or_query(spark):
    assert J.split_terms(" a, b,,a ,c ") == ["a", "b", "c"]
    assert J.split_terms("") == []
    df = spark.createDataFrame([("a,b",), ("a, b",)], "t string")
    assert [r.q for r in df.select(J.terms_to_or_query("t").alias("q")).collect()] == ["a ORb", "a OR b"]


def test_terms_are_found_within_texts(spark):
    texts = spark.createDataFrame([("Senior Python Developer",), ("SQL analyst",), ("Аналитик данных",), (None,)],
                                  "name string").where(F.col("name").isNotNull())
    terms = spark.createDataFrame([("python",), ("ANALYST",), ("аналитик",), ("go",)], "term string")
    found = sorted(tuple(r) for r in texts_containing_terms(texts, "name", terms, "term").collect())
    assert found == sorted([("Senior Python Developer", "python"), ("SQL analyst", "ANALYST"),
                            ("Аналитик данных", "аналитик")])


def test_primary_key_check(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 3)], "k string, v int")
    stored = spark.createDataFrame([("b",)], "k string")
    got = sorted(((r.k, r.key_problem) for r in integrity.check_primary_key(rows, ["k"], stored).collect()), key=repr)
    assert got == sorted([("a", None), ("a", "repeated_key"), (None, "null_key"), ("b", "stored_key")], key=repr)


def test_distinct_lower_in(spark):
    df = spark.createDataFrame([("Vacancy",), ("vacancy",), ("other",)], "t string")
    assert [r.t for r in integrity.distinct_lower_in(df, "t", ["Vacancy", "vacancy"]).collect()] == ["vacancy"]


def test_versions_in(spark):
    t0 = dt.datetime(2024, 1, 1)
    hist = spark.createDataFrame([("k", t0), ("k", t0 + dt.timedelta(days=1))], "vacancy_rk string, valid_from_dttm timestamp_ntz")
    keys = spark.createDataFrame([("k", t0)], "vacancy_rk string, valid_from_dttm timestamp_ntz")
    assert versions.versions_in(hist, keys).count() == 1


def test_json_payload_files(spark):
    # Made-up saved responses: an area tree file and a dictionaries file.
    d = tempfile.mkdtemp(prefix="jobmart-json-")
    with open(os.path.join(d, "areas.json"), "w") as f:
        json.dump([{"id": "1", "parent_id": None, "name": "North", "areas": []}, {"id": "2", "name": "South"}], f)
    tree = read_json_payloads(spark, d, schemas.AREA_TREE)
    assert sorted(r.id for r in tree.collect()) == ["1", "2"]
    bodies = spark.createDataFrame([('{"currency": [{"code": "RUR", "name": "Rouble", "rate": 1}], "other": []}',)], "b string")
    got = dictionary_entries(bodies, "b", "currency", schemas.CURRENCY_ENTRY).select("position", "entry.code").collect()
    assert [tuple(r) for r in got] == [(0, "RUR")]


def test_append_aligned(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS jobmart_append_test (a int, b string, c date) USING parquet "
              f"LOCATION '{tempfile.mkdtemp(prefix='jobmart-append-')}/t'")
    append_aligned(spark.createDataFrame([("7", "x")], "a string, b string"), "jobmart_append_test")
    assert [tuple(r) for r in spark.table("jobmart_append_test").collect()] == [(7, "x", None)]
    spark.sql("DROP TABLE jobmart_append_test")
