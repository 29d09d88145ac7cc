"""Decoding saved responses, checked against Python's own JSON parser."""

import json
import os

import duckdb
import pytest

from jobmart.plans import api as api_jobs
from jobmart.sources import TableSource, api


def _responses(tables_dir):
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM read_parquet('{os.path.join(tables_dir, 'api_responses.parquet')}')")
    names = [d[0] for d in rel.description]
    return [dict(zip(names, r)) for r in rel.fetchall()]


def _load(body):
    try:
        return True, json.loads(body, parse_float=str, parse_int=str)
    except (ValueError, TypeError):
        return False, None


def _judge(r):
    if r["status"] != 200:
        return False, "status", None
    if r["body"] is None or not r["body"].strip():
        return False, "empty", None
    ok, v = _load(r["body"])
    if not ok:
        return False, "malformed", None
    ep = r["endpoint"]
    n = None
    if ep == "vacancies" and isinstance(v, dict) and isinstance(v.get("items"), list):
        n = len(v["items"])
    elif ep == "areas" and isinstance(v, list):
        n = len(v)
    elif ep == "dictionaries" and isinstance(v, dict) and isinstance(v.get("currency"), list):
        n = len(v["currency"])
    elif ep.startswith("employers/") and isinstance(v, dict) and isinstance(v.get("id"), str):
        n = 1
    if n is None:
        return False, "shape", None
    return True, None, n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_judgement_matches_python_parser(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    exp = sorted((r["response_id"],) + _judge(r) for r in _responses(tables_dir))
    got = api.judge_responses(TableSource(spark, tables_dir)("api_responses"))
    act = sorted(tuple(x) for x in got.select("response_id", "ok", "reason", "n_items").collect())
    assert act == exp


def test_junk_after_a_value_is_malformed(spark):
    # Made-up bodies for the test: valid JSON followed by junk, two values, truncation.
    rows = [(1, "vacancies", 200, '{"items": []} x'), (2, "vacancies", 200, '{"items": []}{"items": []}'),
            (3, "vacancies", 200, '{"items": [1, 2]}'), (4, "areas", 200, '[{"id": "1"}'),
            (5, "areas", 200, "  \n "), (6, "employers/7", 200, '{"id": 7}'), (7, "areas", 429, "[]")]
    df = spark.createDataFrame(rows, "response_id bigint, endpoint string, status int, body string")
    got = {r[0]: (r[1], r[2]) for r in api.judge_responses(df).select("response_id", "reason", "n_items").collect()}
    assert got == {1: ("malformed", None), 2: ("malformed", None), 3: (None, 2), 4: ("malformed", None),
                   5: ("empty", None), 6: ("shape", None), 7: ("status", None)}


def test_vacancy_items_match_python_parser(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    exp = []
    for r in _responses(tables_dir):
        ok, _, _ = _judge(r)
        if not ok or r["endpoint"] != "vacancies":
            continue
        v = json.loads(r["body"], parse_float=str, parse_int=str)
        page = v.get("page")
        for pos, it in enumerate(v["items"]):
            sal = it.get("salary") or {}
            g = sal.get("gross")

            def txt(x):
                return None if x is None else (x if isinstance(x, str) else json.dumps(x))

            exp.append((
                r["response_id"], None if page is None else int(page), pos, txt(it.get("id")), txt(it.get("name")),
                txt(it.get("alternate_url")), txt(sal.get("from")), txt(sal.get("to")), txt(sal.get("currency")),
                g if isinstance(g, bool) else None, txt((it.get("employer") or {}).get("id")),
                txt((it.get("area") or {}).get("id")),
            ))
    got = api_jobs.api_vacancy_items_job(spark, tables_dir)
    act = [tuple(r) for r in got.collect()]
    assert sorted(act, key=repr) == sorted(exp, key=repr)
