"""Loads into a warehouse that lacks tables, and extracts whose employers are new."""

import datetime as dt
import json
import os

from jobmart.plans import loads, reports, warehouse
from jobmart.session import run_folder

# A made-up day of saved responses: an employer is fetched minutes before its vacancies,
# an area is only in the earlier of two trees, and one body repeats an object key.
DAY = dt.datetime(2024, 3, 1)
AREAS = [{"id": "1", "parent_id": None, "name": "North", "areas": []}, {"id": "2", "parent_id": None, "name": "South", "areas": []}]
ITEM = {"id": "v1", "name": "Baker", "alternate_url": "http://x.example/v1", "employer": {"id": "e1"}, "area": {"id": "2"},
        "salary": {"from": 100, "to": None, "currency": "USD", "gross": False}}
RESPONSES = [
    (1, DAY.replace(hour=5), "areas", "", 200, json.dumps(AREAS)),
    (2, DAY.replace(hour=5, minute=10), "areas", "", 200, json.dumps([AREAS[0] | {"name": "Far North"}])),
    (3, DAY.replace(hour=5, minute=20), "dictionaries", "", 200, json.dumps({"currency": [{"code": "USD", "name": "Dollar", "rate": 0.01}]})),
    (4, DAY.replace(hour=5, minute=55), "employers/e1", "", 200, '{"id": "e1", "name": "Old", "name": "Mill", "site_url": "", "area": {"id": "1"}}'),
    (5, DAY.replace(hour=6, minute=10), "vacancies", "text=baker", 200, json.dumps({"items": [ITEM], "page": 0})),
]


def saved(spark):
    folder = run_folder(spark, "first-load-test")
    rows = spark.createDataFrame(RESPONSES, "response_id long, fetched_at timestamp_ntz, endpoint string, params string, status int, body string")
    rows.write.parquet(f"{folder}/api_responses.parquet")
    return folder


def test_new_employer_and_all_area_trees_count_on_the_same_day(spark):
    history = warehouse.load_from_api_responses_job(spark, saved(spark)).collect()
    assert [(r.vacancy_id, r.vacancy_sal_from, r.valid_from_dttm) for r in history] == [("v1", 100, DAY.replace(hour=6, minute=10))]


def test_missing_stored_tables_are_created(spark, sf0001):
    folder = saved(spark)
    status = {r.table_name: (r.created, r.row_count) for r in warehouse.warehouse_ensure_job(spark, folder).collect()}
    assert status == dict.fromkeys(["location", "currency", "employer", "vacancy"], (True, 0))
    spark.read.parquet(os.path.join(sf0001, "area_tree.parquet")).write.parquet(f"{folder}/area_tree.parquet")
    assert loads.load_locations_job(spark, folder).count() > 0


def test_reports_on_a_few_versions_worked_out_by_hand(spark):
    end = dt.datetime(9999, 12, 31)
    # (100 + 201) / 2 = 150 at 90.00 less 13% = 11745; 1000 net = 1000; the closed version counts nowhere.
    hist = spark.createDataFrame(
        [("a", "Cook", "e1", "usd", 100, 201, 1, end), ("b", "Guard", "e1", "rur", 1000, None, 0, end), ("c", "Clerk", "e2", "rur", None, None, None, end),
         ("d", "Old", "e2", "rur", 5, 5, 0, DAY)],
        "vacancy_rk string, vacancy_name string, employer_rk string, currency_rk string, vacancy_sal_from int, vacancy_sal_to int, "
        "vacancy_sal_gross_flg int, valid_to_dttm timestamp_ntz",
    ).selectExpr("*", "concat('u', vacancy_rk) vacancy_url", "vacancy_rk vacancy_id", "cast(valid_to_dttm as timestamp_ntz) valid_from_dttm", "'l' location_rk")
    employers = spark.createDataFrame([("e1", "Mill"), ("e2", "Shop")], "employer_rk string, employer_name string")
    currencies = spark.createDataFrame([("usd", "Dollar", 90.0), ("rur", "Rouble", 1.0)], "currency_rk string, currency_name string, r double").selectExpr(
        "*", "cast(r as decimal(5,2)) currency_rub_rate")
    assert [tuple(r) for r in reports.vacancies_per_employer(hist, employers).collect()] == [("Mill", 2), ("Shop", 1)]
    assert reports.avg_salary(hist, currencies).first()[0] == 6373  # (11745 + 1000) / 2 = 6372.5
    assert [tuple(r) for r in reports.above_avg_salary(hist, currencies).collect()] == [("Cook", "ua", 11745)]
    assert reports.all_vacancies(hist, employers, currencies).count() == 3
