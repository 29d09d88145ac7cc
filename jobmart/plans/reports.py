"""The warehouse's reports over current vacancy versions.

All of them read only open versions.  Net pay is the salary midpoint converted
to roubles at the stored rate, less 13% income tax unless the salary is stated
net.  Aggregations run partially before any shuffle, so an employer holding a
large share of the vacancies does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobmart.functions import exact_rounded_mean, matches_like, round_half_away, simple_upper
from jobmart.operators.pay import current_versions, region_map, with_net_pay
from jobmart.sources import TableSource
from jobmart.storage import TableStore


# --- operators ---------------------------------------------------------------------


def vacancies_per_employer(hist: DataFrame, employer_dim: DataFrame) -> DataFrame:
    """(employer_name, vacancy_cnt) over current versions, largest first.

    Namesake employers merge and a vacancy with two open versions counts twice.
    Counts are taken per employer key first, so the join sees one row per employer.
    """
    per_key = current_versions(hist).groupBy("employer_rk").agg(F.count(F.lit(1)).alias("n"))
    names = employer_dim.select("employer_rk", "employer_name")
    return (
        per_key.join(names, "employer_rk", "left")
        .groupBy("employer_name")
        .agg(F.sum("n").cast("bigint").alias("vacancy_cnt"))
        .orderBy(F.desc("vacancy_cnt"), F.asc_nulls_last("employer_name"))
    )


def all_vacancies(hist: DataFrame, employer_dim: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """Every current version with employer, bounds, currency name and link, ordered on
    the unconverted bounds (upper, then lower, then employer name; NULLs last)."""
    cur = current_versions(hist).select(
        "employer_rk", "currency_rk", "vacancy_name", "vacancy_sal_from", "vacancy_sal_to", "vacancy_url"
    )
    names = employer_dim.select("employer_rk", "employer_name")
    currencies = currency_dim.select("currency_rk", "currency_name")
    return (
        cur.join(names, "employer_rk", "left")
        .join(currencies, "currency_rk", "left")
        .select(
            "employer_name", "vacancy_name", "vacancy_sal_from", "vacancy_sal_to", "currency_name", "vacancy_url"
        )
        .orderBy(
            F.asc_nulls_last("vacancy_sal_to"),
            F.asc_nulls_last("vacancy_sal_from"),
            F.asc_nulls_last("employer_name"),
        )
    )


def paid_current(hist: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """Current versions with at least one salary bound, with `mid` and `net_pay`."""
    rows = current_versions(hist).where(
        F.col("vacancy_sal_from").isNotNull() | F.col("vacancy_sal_to").isNotNull()
    )
    return with_net_pay(rows, currency_dim)


def _mean_of(df: DataFrame, value: str, alias: str) -> DataFrame:
    return df.agg(
        exact_rounded_mean(F.sum(value), F.count(value), 4).alias(alias)
    )


def avg_salary(hist: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """One row: `avg_sal`, the exact mean net pay rounded half away from zero."""
    return _mean_of(paid_current(hist, currency_dim), "net_pay", "avg_sal")


def above_avg_salary(hist: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """Current versions whose rounded net pay is above the rounded mean.

    The mean is a scalar subquery: computed once from partial aggregates and
    compared inside the filter, instead of an unpartitioned window.
    """
    paid = paid_current(hist, currency_dim).where(F.col("net_pay").isNotNull())
    mean = _mean_of(paid, "net_pay", "avg_sal").scalar()
    rounded = round_half_away("net_pay")
    return paid.where(rounded > mean).select(
        "vacancy_name", "vacancy_url", rounded.cast("int").alias("avg_rub_sal_net")
    )


def keyword_search(hist: DataFrame, keyword: str) -> DataFrame:
    """Current versions whose upper-cased name matches LIKE '%keyword%' (wildcards kept)."""
    return (
        current_versions(hist)
        .where(matches_like("vacancy_name", keyword))
        .select("vacancy_name", "vacancy_url")
    )


def keyword_search_literal(hist: DataFrame, keyword: str) -> DataFrame:
    """Current versions whose name contains the keyword literally, ignoring case."""
    return (
        current_versions(hist)
        .where(F.contains(simple_upper("vacancy_name"), simple_upper(F.lit(keyword))))
        .select("vacancy_name", "vacancy_url")
    )


def net_pay_per_version(hist: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """Every current version with its midpoint, exact net pay and rounded net pay."""
    return with_net_pay(current_versions(hist), currency_dim).select(
        "vacancy_rk",
        "valid_from_dttm",
        "mid",
        "net_pay",
        round_half_away("net_pay").cast("bigint").alias("net_pay_rounded"),
    )


def _pay_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("vacancy_cnt"),
        F.count("net_pay").alias("paid_cnt"),
        F.sum("net_pay").alias("net_sum"),
    )


def salary_by_employer(hist: DataFrame, employer_dim: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """Per employer key: current versions, those with net pay, and their rounded mean."""
    stats = _pay_stats(with_net_pay(current_versions(hist), currency_dim), ["employer_rk"])
    names = employer_dim.select("employer_rk", "employer_name")
    return stats.join(names, "employer_rk", "left").select(
        "employer_rk",
        "employer_name",
        "vacancy_cnt",
        "paid_cnt",
        exact_rounded_mean(F.col("net_sum"), F.col("paid_cnt"), 4).alias("avg_net"),
    )


def salary_by_region(hist: DataFrame, location_dim: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """Per top-level region (NULL when unresolved): counts and rounded mean net pay.

    Versions are summed per location first; only that small table meets the
    region map, and the sums are then rolled up per region.
    """
    per_loc = _pay_stats(with_net_pay(current_versions(hist), currency_dim), ["location_rk"])
    regions = region_map(location_dim)
    return (
        per_loc.join(regions, "location_rk", "left")
        .groupBy("region_rk", "region_name")
        .agg(
            F.sum("vacancy_cnt").cast("bigint").alias("vacancy_cnt"),
            F.sum("paid_cnt").cast("bigint").alias("paid_cnt"),
            F.sum("net_sum").alias("net_sum"),
        )
        .select(
            "region_rk",
            "region_name",
            "vacancy_cnt",
            "paid_cnt",
            exact_rounded_mean(F.col("net_sum"), F.col("paid_cnt"), 4).alias("avg_net"),
        )
    )


# --- jobs over a folder of tables ------------------------------------------------------


def report_vacancies_per_employer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return vacancies_per_employer(t("vacancy_hist"), t("employer_dim"))


def report_all_vacancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return all_vacancies(t("vacancy_hist"), t("employer_dim"), t("currency_dim"))


def report_avg_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return avg_salary(t("vacancy_hist"), t("currency_dim"))


def report_above_avg_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return above_avg_salary(t("vacancy_hist"), t("currency_dim"))


def report_keyword_search(spark: SparkSession, tables_dir: str, keyword: str = "analyst") -> DataFrame:
    return keyword_search(TableSource(spark, tables_dir)("vacancy_hist"), keyword)


def report_keyword_search_strict(spark: SparkSession, tables_dir: str, keyword: str = "100%") -> DataFrame:
    return keyword_search_literal(TableSource(spark, tables_dir)("vacancy_hist"), keyword)


def vacancy_net_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return net_pay_per_version(t("vacancy_hist"), t("currency_dim"))


def salary_by_employer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return salary_by_employer(t("vacancy_hist"), t("employer_dim"), t("currency_dim"))


def salary_by_region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return salary_by_region(t("vacancy_hist"), t("location_dim"), t("currency_dim"))


def salary_imputation(hist: DataFrame, currency_dim: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Estimated net pay for current versions that publish no salary bound, learned
    from the current versions that have a net pay."""
    from jobmart.operators import imputation

    regions = region_map(location_dim).select("location_rk", "region_rk")
    cur = with_net_pay(current_versions(hist), currency_dim).join(regions, "location_rk", "left")
    paid = cur.where(F.col("net_pay").isNotNull())
    unpaid = cur.where(F.col("vacancy_sal_from").isNull() & F.col("vacancy_sal_to").isNull())
    stats, overall = imputation.fit(paid)
    return imputation.predict(
        unpaid.select("vacancy_rk", "valid_from_dttm", "vacancy_name", "employer_rk", "region_rk"), stats, overall
    )


def salary_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return salary_imputation(t("vacancy_hist"), t("currency_dim"), t("location_dim"))


def imputation_accuracy(hist: DataFrame, currency_dim: DataFrame, location_dim: DataFrame) -> DataFrame:
    """The salary estimate against known pay that it hasn't seen.

    A quarter of the current versions with a net pay is held out, by a checksum of their
    keys.  The estimate for these, and the median they are compared with, come from the rest.
    """
    from jobmart.operators import imputation

    regions = region_map(location_dim).select("location_rk", "region_rk")
    known = with_net_pay(current_versions(hist), currency_dim).where(F.col("net_pay").isNotNull()).join(regions, "location_rk", "left")
    held_out = F.substring(F.md5("vacancy_rk"), 1, 1) < "4"
    rest = known.where(~held_out)
    stats, overall = imputation.fit(rest)
    median = rest.agg(F.median(F.col("net_pay").cast("double"))).scalar()
    rows = known.where(held_out).select("vacancy_rk", "valid_from_dttm", "vacancy_name", "employer_rk", "region_rk", "net_pay")
    judged = imputation.predict(rows, stats, overall).withColumn("_median", median).select(
        "vacancy_rk", "valid_from_dttm", F.col("net_pay").cast("double").alias("actual"),
        # Pay of zero teaches the estimate nothing; where there is no other, the median stands in.
        F.coalesce(F.col("est_net_pay").cast("double"), "_median").alias("estimate"), "_median")
    return judged.select("vacancy_rk", "valid_from_dttm", "actual", "estimate", F.abs(F.col("estimate") - F.col("actual")).alias("abs_error"),
                         F.abs(F.col("_median") - F.col("actual")).alias("baseline_error"))


def salary_imputation_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimate's error per held-out version; the mean errors are written as `score`."""
    t = TableSource(spark, tables_dir)
    store = TableStore.for_job(spark, "salary_imputation_accuracy")
    errors = store.write(imputation_accuracy(t("vacancy_hist"), t("currency_dim"), t("location_dim")), "errors")
    store.write(errors.agg(F.count("*").alias("n"), F.avg("abs_error").alias("abs_error"), F.avg("baseline_error").alias("baseline_error")), "score")
    return errors
