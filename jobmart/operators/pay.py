"""Net pay of vacancy versions and the location-to-region map used to group it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from jobmart.functions import midpoint, net_pay, open_end


def current_versions(hist: DataFrame) -> DataFrame:
    """Rows of the vacancy history that are still open."""
    return hist.where(F.col("valid_to_dttm") == open_end())


def with_net_pay(rows: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """Add `mid` (bigint) and `net_pay` (decimal(38,4)) to vacancy rows.

    The rate comes from the currency row with the same key; a NULL or unknown
    currency gives a NULL net pay.
    """
    rates = currency_dim.select("currency_rk", "currency_rub_rate")
    mid = midpoint("vacancy_sal_from", "vacancy_sal_to")
    return (
        rows.join(rates, "currency_rk", "left")
        .withColumn("mid", mid)
        .withColumn("net_pay", net_pay("mid", "currency_rub_rate", "vacancy_sal_gross_flg"))
        .drop("currency_rub_rate")
    )


def region_map(location_dim: DataFrame, max_steps: int = 3) -> DataFrame:
    """location_rk -> region_rk and region_name, the LVL1 ancestor reached by at most
    `max_steps` parent links.  A missing link or a longer path gives NULL."""
    loc = location_dim.select(
        "location_rk", "location_lvl", "parent_location_rk", "location_name"
    ).dropDuplicates(["location_rk"])
    cur = loc.select(
        F.col("location_rk"),
        F.col("location_rk").alias("at_rk"),
        F.col("location_lvl").alias("at_lvl"),
        F.col("parent_location_rk").alias("at_parent"),
        F.col("location_name").alias("at_name"),
    )
    region = F.when(F.col("at_lvl") == "LVL1", F.struct(F.col("at_rk").alias("rk"), F.col("at_name").alias("name")))
    cur = cur.withColumn("region", region)
    for _ in range(max_steps):
        step = loc.select(
            F.col("location_rk").alias("nx_rk"),
            F.col("location_lvl").alias("nx_lvl"),
            F.col("parent_location_rk").alias("nx_parent"),
            F.col("location_name").alias("nx_name"),
        )
        cur = (
            cur.join(step, (F.col("region").isNull()) & (F.col("at_parent") == F.col("nx_rk")), "left")
            .withColumn(
                "region",
                F.coalesce(
                    F.col("region"),
                    F.when(F.col("nx_lvl") == "LVL1", F.struct(F.col("nx_rk").alias("rk"), F.col("nx_name").alias("name"))),
                ),
            )
            .select(
                "location_rk",
                F.col("nx_rk").alias("at_rk"),
                F.col("nx_lvl").alias("at_lvl"),
                F.col("nx_parent").alias("at_parent"),
                F.col("nx_name").alias("at_name"),
                "region",
            )
        )
    return cur.select(
        "location_rk", F.col("region.rk").alias("region_rk"), F.col("region.name").alias("region_name")
    )
