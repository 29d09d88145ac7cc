"""Jobs over saved API responses: judging, decoding and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from jobmart.sources import TableSource, api
from jobmart.storage import TableStore

JUDGED_COLUMNS = ["response_id", "endpoint", "status", "ok", "reason", "n_items"]


def decode_api_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = api.judge_responses(TableSource(spark, tables_dir)("api_responses")).select(
        *JUDGED_COLUMNS, "fetched_at", "params", "body"
    )
    store = TableStore.for_job(spark, "decode_api_responses")
    out = store.write(judged.drop("body"), "judged")
    quarantine = judged.where(~F.col("ok")).select(
        "response_id", "fetched_at", "endpoint", "params", "status", "reason", "body"
    )
    store.write(quarantine, "quarantine")
    return out.select(*JUDGED_COLUMNS)


def requests_without_answer(responses: DataFrame) -> DataFrame:
    """Requests (day, endpoint and parameters) of which no response is usable, with the
    number of attempts and the status and reason of the latest one."""
    latest = F.struct("fetched_at", "response_id")
    requests = api.judge_responses(responses).groupBy(F.to_date("fetched_at").alias("fetch_date"), "endpoint", "params").agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by("status", latest).alias("last_status"),
        F.max_by("reason", latest).alias("last_reason"), F.bool_or("ok").alias("_answered"),
    )
    return requests.where(~F.col("_answered")).drop("_answered")


def requests_to_retry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_without_answer(TableSource(spark, tables_dir)("api_responses"))


def search_coverage(responses: DataFrame) -> DataFrame:
    """Per day and search, the result pages that no usable response holds, and the vacancies
    received beside those found.  A search is a request without its page number."""
    parts = F.filter(F.split("params", "&"), lambda part: F.split_part(part, F.lit("="), F.lit(1)) != "page")
    pages = api.vacancy_pages(responses).select(
        F.to_date("fetched_at").alias("fetch_date"), F.array_join(parts, "&").alias("search"), "found", "pages",
        # The page itself first, then its vacancies, so that a search without any keeps a row.
        F.inline(F.concat(
            F.array(F.struct("page", F.lit(None).cast("string").alias("id"))),
            F.coalesce(F.transform("ids", lambda i: F.struct(F.lit(None).cast("int").alias("page"), i.alias("id"))), F.array()),
        )),
    )
    search = ["fetch_date", "search"]
    distinct = pages.groupBy(*search, "page", "id").agg(F.max("found").alias("found"), F.max("pages").alias("pages"))
    whole = distinct.groupBy(*search).agg(
        F.max("found").alias("n_found"), F.max("pages").alias("n_pages"), F.collect_set("page").alias("_held"), F.count("id").alias("n_vacancies"))
    asked = F.when(F.col("n_pages") > 0, F.sequence(F.lit(0), F.col("n_pages") - 1)).when(F.col("n_pages").isNotNull(), F.array().cast("array<int>"))
    return whole.select(*search, "n_found", "n_pages", F.array_except(asked, "_held").alias("missing_pages"), "n_vacancies")


def search_page_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_coverage(TableSource(spark, tables_dir)("api_responses"))


def api_vacancy_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.vacancy_items(TableSource(spark, tables_dir)("api_responses")).drop("fetched_at", "params")


def api_area_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.area_nodes(TableSource(spark, tables_dir)("api_responses"))


def api_currency_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.currency_entries(TableSource(spark, tables_dir)("api_responses")).drop("rate_text")


def api_employer_docs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    tracked = t("employer_dim").select(F.col("employer_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return api.employer_documents(t("api_responses")).join(tracked, "id", "left_semi").select(
        "response_id", "fetched_at", "id", "name", "site_url", "area_id"
    )
