"""Jobs over employer documents, currency snapshots and the stored dimensions:
change logs, staleness previews, namesakes and reference integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from jobmart.config import NULL_TEXT
from jobmart.operators import integrity, staging
from jobmart.operators.pay import current_versions, with_net_pay
from jobmart.sources import TableSource


def employer_changes(docs: DataFrame) -> DataFrame:
    """Document fetches that changed name, site or area against the same employer's
    previous fetch (order: fetched_at, then name, site, area id; NULLs first)."""
    rows = docs.where(F.col("id").isNotNull()).select(
        "id", "fetched_at", "name", "site_url", F.col("area.id").alias("area_id")
    )
    w = Window.partitionBy("id").orderBy("fetched_at", "name", "site_url", "area_id")
    fields = [("name", "name"), ("site_url", "site_url"), ("area", "area_id")]
    rows = rows.select(
        "*", F.row_number().over(w).alias("_rn"), *[F.lag(c).over(w).alias(f"_p_{c}") for _, c in fields]
    )
    changed = integrity.reasons_column([(label, ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))) for label, c in fields])
    return (
        rows.where(F.col("_rn") > 1)
        .select("id", "fetched_at", changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


def employer_staleness(employer_dim: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored employers whose latest document differs, and in which fields.  A stored
    'None' equals a NULL in the document."""
    mapped = staging.map_employer_docs(docs).where(F.col("employer_rk").isNotNull())
    order = F.struct("fetched_at", "employer_name", "employer_url", "_area_id")
    latest = mapped.groupBy("employer_rk").agg(
        F.max_by(F.struct("fetched_at", "employer_name", "employer_url", "location_rk"), order).alias("d")
    )
    j = employer_dim.select("employer_rk", "employer_name", "employer_url", "location_rk").join(
        latest, "employer_rk", "inner"
    )

    def same(c):
        stored, doc = F.col(c), F.col(f"d.{c}")
        return stored.eqNullSafe(doc) | ((stored == F.lit(NULL_TEXT)) & doc.isNull())

    changed = integrity.reasons_column([(c, ~same(c)) for c in ("employer_name", "employer_url", "location_rk")])
    return j.select(
        "employer_rk", F.col("d.fetched_at").alias("latest_fetched_at"), changed.alias("changed")
    ).where(F.size("changed") > 0)


def namesakes(employer_dim: DataFrame) -> DataFrame:
    """Names held by two or more employers, with their ids sorted as text."""
    return (
        employer_dim.groupBy("employer_name")
        .agg(
            F.count_distinct("employer_rk").alias("n_employers"),
            F.array_sort(F.collect_set("employer_id")).alias("employer_ids"),
        )
        .where(F.col("n_employers") >= 2)
    )


def rate_history(snapshots: DataFrame) -> DataFrame:
    """Per currency and snapshot, the stored-form rate and whether it moved since the
    currency's previous snapshot with a valid entry."""
    entries = staging.stage_currencies(snapshots).where(
        F.col("currency_id").isNotNull() & F.col("currency_rub_rate").isNotNull()
    )
    per_snap = entries.groupBy("currency_id", "fetched_at").agg(
        F.max_by("currency_rub_rate", "position").alias("currency_rub_rate")
    )
    w = Window.partitionBy("currency_id").orderBy("fetched_at")
    prev = F.lag("currency_rub_rate").over(w)
    return per_snap.select(
        "currency_id", "fetched_at", "currency_rub_rate", prev.alias("prev_rub_rate")
    ).withColumn(
        "changed", F.col("prev_rub_rate").isNotNull() & (F.col("prev_rub_rate") != F.col("currency_rub_rate"))
    )


def orphans(employer_dim: DataFrame, hist: DataFrame, location_dim: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """Every non-NULL reference to a dimension row that does not exist."""
    def missing(rows, table, row_key, col, dim, dim_key):
        keys = dim.select(F.col(dim_key).alias("_k")).distinct()
        return (
            rows.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_k"), "left_anti")
            .select(
                F.lit(table).alias("table_name"),
                row_key.alias("row_key"),
                F.lit(col).alias("column_name"),
                F.col(col).alias("missing_value"),
            )
        )

    hist_key = F.concat(F.col("vacancy_rk"), F.lit("|"), F.date_format("valid_from_dttm", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    parts = [
        missing(employer_dim, "employer", F.col("employer_rk"), "location_rk", location_dim, "location_rk"),
        missing(hist, "vacancy", hist_key, "employer_rk", employer_dim, "employer_rk"),
        missing(hist, "vacancy", hist_key, "currency_rk", currency_dim, "currency_rk"),
        missing(hist, "vacancy", hist_key, "location_rk", location_dim, "location_rk"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def net_pay_quantiles(hist: DataFrame, currency_dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per currency: rows with net pay, and approximate median and 90th percentile.

    `percentile_approx` merges per-partition summaries; its rank error is at most
    n / accuracy and it returns values present in the group.
    """
    rows = with_net_pay(current_versions(hist), currency_dim).where(F.col("net_pay").isNotNull())
    q = F.percentile_approx(F.col("net_pay").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("currency_rk").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "currency_rk", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# --- jobs ------------------------------------------------------------------------------------


def employer_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employer_changes(TableSource(spark, tables_dir)("employer_docs"))


def employer_dim_staleness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return employer_staleness(t("employer_dim"), t("employer_docs"))


def employer_namesakes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return namesakes(TableSource(spark, tables_dir)("employer_dim"))


def currency_rate_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_history(TableSource(spark, tables_dir)("currency_snapshots"))


def orphan_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return orphans(t("employer_dim"), t("vacancy_hist"), t("location_dim"), t("currency_dim"))


def approx_net_pay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return net_pay_quantiles(t("vacancy_hist"), t("currency_dim"))


def location_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from jobmart.operators.hierarchy import walk_to_root

    return walk_to_root(TableSource(spark, tables_dir)("location_dim")).drop("visited")


def location_subtree_vacancies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from jobmart.operators.hierarchy import subtree_counts

    t = TableSource(spark, tables_dir)
    return subtree_counts(t("location_dim"), t("vacancy_hist"))
