"""Estimating net pay for vacancies that publish no salary.

The estimate pools what vacancies with a salary say about three groups a
vacancy belongs to: its employer, its top-level region and each word of its
title.  Each group's mean log net pay, as a deviation from the overall mean,
is shrunk toward zero by n / (n + k), where k is the ratio of the spread
within groups to the spread between that kind's group means (an empirical
Bayes estimate per kind: a kind whose groups do not differ is shrunk to
nothing).  A vacancy's estimate is the overall mean plus the shrunk deviations
of its groups, an additive model on the log scale.
Everything is group-by and join: one statistics table per group kind, each
combined partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ROW_ID = ["vacancy_rk", "valid_from_dttm"]


def title_words(name) -> Column:
    """Distinct lower-case words of two or more letters or digits."""
    c = F.col(name) if isinstance(name, str) else name
    words = F.split(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= 2))


def _groups(rows: DataFrame) -> DataFrame:
    """(row id, group kind, group value) for every group a row belongs to."""
    emp = rows.select(*ROW_ID, F.lit("employer").alias("kind"), F.col("employer_rk").alias("grp"))
    reg = rows.select(*ROW_ID, F.lit("region").alias("kind"), F.col("region_rk").alias("grp"))
    words = rows.select(*ROW_ID, F.lit("word").alias("kind"), F.explode(title_words("vacancy_name")).alias("grp"))
    return emp.unionByName(reg).unionByName(words).where(F.col("grp").isNotNull())


def fit(paid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group statistics (kind, grp, n, mean log pay, shrinkage k) and the overall
    mean, from rows with a positive `net_pay`."""
    p = paid.where(F.col("net_pay") > 0).withColumn("y", F.log(F.col("net_pay").cast("double")))
    overall = p.agg(F.avg("y").alias("mu"), F.var_pop("y").alias("s2"))
    s2 = overall.select("s2").scalar()
    g = _groups(p).join(p.select(*ROW_ID, "y"), ROW_ID)
    stats = g.groupBy("kind", "grp").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("m"))
    # Between-group variance per kind, net of the noise in each group mean.  One
    # row per kind (employer, region, word), so the table is broadcast.
    spread = (
        stats.groupBy("kind")
        .agg(F.var_pop("m").alias("vm"), F.avg(F.lit(1.0) / F.col("n")).alias("inv_n"))
        .select("kind", (s2 / F.greatest(F.col("vm") - s2 * F.col("inv_n"), F.lit(1e-9))).alias("k"))
    )
    return stats.join(F.broadcast(spread), "kind"), overall.select("mu")


def predict(rows: DataFrame, stats: DataFrame, overall: DataFrame) -> DataFrame:
    """Rows with `est_net_pay` (rounded roubles) and `n_groups`, the groups that informed it."""
    mu = overall.select("mu").scalar()
    g = _groups(rows).join(stats, ["kind", "grp"])
    w = F.col("n") / (F.col("n") + F.col("k"))
    per_row = g.groupBy(*ROW_ID).agg(
        F.sum(w * (F.col("m") - mu)).alias("dev"), F.count(F.lit(1)).alias("n_groups")
    )
    out = rows.join(per_row, ROW_ID, "left")
    est = F.exp(mu + F.coalesce(F.col("dev"), F.lit(0.0)))
    return out.withColumn("est_net_pay", F.round(est, 0).cast("bigint")).withColumn(
        "n_groups", F.coalesce(F.col("n_groups"), F.lit(0)).cast("int")
    ).drop("dev")
