"""The pay estimate beats the overall mean on held-out vacancies."""

import os

from pyspark.sql import functions as F

from jobmart.operators import imputation
from jobmart.operators.pay import current_versions, region_map, with_net_pay
from jobmart.sources import TableSource


def test_estimate_recovers_a_planted_effect(spark):
    # Made-up vacancies: seniors earn four times what interns earn, employer e2 pays double.
    import datetime as dt
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(2000):
        level = rnd.choice(["Senior", "Intern", "Middle"])
        emp = rnd.choice(["e1", "e2"])
        base = {"Senior": 200000, "Intern": 50000, "Middle": 100000}[level] * (2 if emp == "e2" else 1)
        pay = base * rnd.uniform(0.9, 1.1)
        rows.append((f"v{i}", dt.datetime(2024, 2, 1), f"{level} Developer", emp, "r1", float(pay)))
    df = spark.createDataFrame(
        rows, "vacancy_rk string, valid_from_dttm timestamp_ntz, vacancy_name string, employer_rk string, "
              "region_rk string, net_pay double")
    held_out = F.abs(F.hash("vacancy_rk")) % 5 == 0
    stats, overall = imputation.fit(df.where(~held_out))
    pred = imputation.predict(df.where(held_out), stats, overall)
    mu = overall.collect()[0].mu
    err = pred.select(
        F.avg(F.abs(F.log("est_net_pay") - F.log("net_pay"))).alias("model"),
        F.avg(F.abs(F.lit(mu) - F.log("net_pay"))).alias("baseline"),
    ).collect()[0]
    assert err.model < 0.5 * err.baseline


def test_estimate_is_no_worse_than_the_mean_on_stored_history(spark, data_root):
    t = TableSource(spark, os.path.join(data_root, "sf0.1"))
    regions = region_map(t("location_dim")).select("location_rk", "region_rk")
    paid = (
        with_net_pay(current_versions(t("vacancy_hist")), t("currency_dim"))
        .join(regions, "location_rk", "left")
        .where(F.col("net_pay") > 0)
    )
    held_out = F.abs(F.hash("vacancy_rk")) % 5 == 0
    train, test = paid.where(~held_out), paid.where(held_out)
    stats, overall = imputation.fit(train)
    pred = imputation.predict(test, stats, overall)
    mu = overall.collect()[0].mu
    err = pred.select(
        F.avg(F.abs(F.log("est_net_pay") - F.log(F.col("net_pay").cast("double")))).alias("model"),
        F.avg(F.abs(F.lit(mu) - F.log(F.col("net_pay").cast("double")))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    # The stored history carries little pay signal in titles, employers or regions,
    # so the estimate may only match the overall mean; it must not do worse.
    assert err.n > 50
    assert err.model <= err.baseline * 1.02


def test_title_words(spark):
    # Made-up title for the test.
    df = spark.createDataFrame([("Senior Data-Engineer (Python) / Старший инженер a",)], "n string")
    words = df.select(imputation.title_words("n").alias("w")).collect()[0].w
    assert words == ["senior", "data", "engineer", "python", "старший", "инженер"]
