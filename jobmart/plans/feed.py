"""Jobs over the raw vacancy feed: search filters, duplicates, lateness, lifetimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from jobmart.functions import simple_upper, split_terms, terms_to_or_query
from jobmart.operators.matching import split_terms_column, texts_containing_terms
from jobmart.operators.pay import current_versions
from jobmart.sources import TableSource
from jobmart.storage import TableStore

FEED_KEY = ["load_ts", "search_text", "page", "position", "id"]
DEFAULT_TERMS = "Developer, Analyst, SQL, Python"
#: Fields whose absence in many rows points to a changed or failing service.
WATCHED_FIELDS = [
    "id", "name", "alternate_url", "salary.from", "salary.to", "salary.currency", "salary.gross", "employer.id", "area.id",
    "snippet.requirement",
]


def matching_terms(feed: DataFrame, terms: str) -> DataFrame:
    """Feed rows whose name contains any of the comma-separated terms (ignoring case),
    with `n_terms`, how many distinct terms match.  No terms keeps every row."""
    ts = split_terms(terms)
    if not ts:
        return feed.select(*FEED_KEY, "name", F.lit(0).alias("n_terms"))
    uterms, uname = [simple_upper(F.lit(t)) for t in ts], simple_upper("name")
    # A plain sum, so that a name is upper-cased once for all terms.  Terms that differ only
    # in case count once.
    n = F.lit(0)
    for i, t in enumerate(uterms):
        n = n + (F.contains(uname, t) & ~t.isin(uterms[:i]) if i else F.contains(uname, t)).cast("int")
    return feed.select(*FEED_KEY, "name", n.cast("int").alias("n_terms")).where(F.col("n_terms") > 0)


def for_employers(feed: DataFrame, employer_ids: list[str]) -> DataFrame:
    """Feed rows of the listed employers (exact text); an empty list keeps every row."""
    rows = feed if not employer_ids else feed.where(F.col("employer.id").isin(list(employer_ids)))
    return rows.select(*FEED_KEY, "name", F.col("employer.id").alias("employer_id"))


def first_pages(feed: DataFrame, n: int) -> DataFrame:
    """Rows on the n smallest distinct pages of each (extract, search).

    Pages are ranked on the distinct pages alone; the kept pages then select rows
    through a semi-join, so a large extract is never gathered into one task.
    """
    grp = ["load_ts", "search_text"]
    if n <= 0:
        return feed.select(*FEED_KEY).limit(0)
    pages = feed.select(*grp, "page").distinct()
    ranked = pages.withColumn("_r", F.dense_rank().over(Window.partitionBy(*grp).orderBy("page")))
    kept = ranked.where(F.col("_r") <= n).drop("_r")
    return feed.join(kept, grp + ["page"], "left_semi").select(*FEED_KEY)


def exact_duplicates(feed: DataFrame) -> DataFrame:
    """Groups of feed rows equal in every column (nested fields included, NULLs equal).

    Rows are counted by a hash first, and only those whose hash repeats are compared in
    full, so no task holds whole rows that have no copy.
    """
    hashed = F.xxhash64(*feed.columns)
    repeated = feed.groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    # Stored first, so that the join is planned by its size.
    repeated = TableStore.for_job(feed.sparkSession, "exact_duplicates").write(repeated, "repeated_hashes")
    return (
        feed.join(repeated, hashed == F.col("_hash"), "left_semi")
        .groupBy(*feed.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*FEED_KEY, "copies")
    )


def late_pages(feed: DataFrame, hours: int = 24) -> DataFrame:
    """Pages whose first row landed more than `hours` after the extract ran."""
    g = feed.groupBy("load_ts", "search_text", "page").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingested_at").alias("first_ingested_at")
    )
    return g.where(F.col("first_ingested_at") > F.timestamp_add("HOUR", F.lit(hours), F.col("load_ts"))).select(
        "load_ts",
        "search_text",
        "page",
        "rows",
        "first_ingested_at",
        F.timestamp_diff("MICROSECOND", F.col("load_ts"), F.col("first_ingested_at")).alias("lateness_us"),
    )


def repeated_keys(feed: DataFrame) -> DataFrame:
    """Vacancies sent more than once in one extract, and how many distinct states."""
    state = F.struct(
        "name", "alternate_url", F.col("salary.from"), F.col("salary.to"), F.col("salary.currency"),
        F.col("salary.gross"), F.col("employer.id"), F.col("area.id"),
    )
    return (
        feed.where(F.col("id").isNotNull())
        .groupBy("load_ts", "id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(state).alias("n_states"))
        .where(F.col("n_rows") > 1)
    )


def lifetimes(feed: DataFrame) -> DataFrame:
    """Per vacancy id: first and last extract, extracts seen, rows, distinct employers."""
    return (
        feed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("load_ts").alias("first_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
            F.count_distinct("load_ts").alias("n_extracts"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.col("employer.id")).alias("n_employers"),
        )
    )


def employer_churn(feed: DataFrame) -> DataFrame:
    """Per extract (but the first) and employer: vacancies listed, appeared since the
    extract before and dropped since then; `n_new` were never listed earlier, `n_gone`
    never are again.  `turnover` relates both changes to the listings of both extracts.

    Windows hold one vacancy of one employer, a row for each extract that lists it.
    """
    # One row per extract, so numbering them in one task is cheap.
    extracts = feed.select("load_ts").distinct().withColumn("_n", F.row_number().over(Window.orderBy("load_ts")))
    listed = (
        feed.select("load_ts", F.col("employer.id").alias("employer_id"), "id")
        .where(F.col("employer_id").isNotNull() & F.col("id").isNotNull()).distinct().join(extracts, "load_ts")
    )
    w = Window.partitionBy("employer_id", "id").orderBy("_n")
    seen = listed.select("employer_id", "_n", F.lag("_n").over(w).alias("_before"), F.lead("_n").over(w).alias("_after"))
    appeared = F.col("_before").isNull() | (F.col("_before") < F.col("_n") - 1)
    dropped = F.col("_after").isNull() | (F.col("_after") > F.col("_n") + 1)
    now = F.struct(
        F.col("_n").alias("_at"), F.lit(1).alias("listed"), F.lit(0).alias("previous"), appeared.cast("int").alias("appeared"),
        F.col("_before").isNull().cast("int").alias("new"), F.lit(0).alias("dropped"), F.lit(0).alias("gone"),
    )
    following = F.struct(
        (F.col("_n") + 1).alias("_at"), F.lit(0).alias("listed"), F.lit(1).alias("previous"), F.lit(0).alias("appeared"),
        F.lit(0).alias("new"), dropped.cast("int").alias("dropped"), F.col("_after").isNull().cast("int").alias("gone"),
    )
    counts = seen.select("employer_id", F.inline(F.array(now, following))).where("_at > 1").groupBy("_at", "employer_id").agg(
        F.sum("listed").alias("n_listed"), F.sum("appeared").alias("appeared"), F.sum("new").alias("n_new"),
        F.sum("dropped").alias("dropped"), F.sum("gone").alias("n_gone"), F.sum("previous").alias("_previous"),
    )
    turnover = (F.col("appeared") + F.col("dropped")) / (F.col("n_listed") + F.col("_previous"))
    return counts.join(extracts, F.col("_at") == F.col("_n")).select(
        "load_ts", "employer_id", "n_listed", "appeared", "n_new", "dropped", "n_gone", turnover.alias("turnover")
    )


def distinct_vacancies_per_employer(feed: DataFrame) -> DataFrame:
    """Per employer: row count and number of distinct vacancy ids.

    The count must stay within 5% of the truth for every employer, which no
    sketch promises for small groups (a HyperLogLog estimate of 13 can be off
    by one).  A two-level aggregation gives the exact count at the same scale:
    distinct (employer, id) pairs first, hashed on both columns so a dominant
    employer spreads over many tasks, then a partial count per employer.
    """
    rows = feed.where(F.col("employer.id").isNotNull()).select(F.col("employer.id").alias("employer_id"), "id")
    n_rows = rows.groupBy("employer_id").agg(F.count(F.lit(1)).alias("n_rows"))
    n_ids = (
        rows.where(F.col("id").isNotNull())
        .distinct()
        .groupBy("employer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return n_rows.join(n_ids, "employer_id", "left").select(
        "employer_id", "n_rows", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("n_vacancies")
    )


def field_health(feed: DataFrame, fields: list[str] = WATCHED_FIELDS, before: int = 7) -> DataFrame:
    """Per extract and field, the rows and the share of them without it, each beside its
    median over the `before` extracts just before; null for the first extract.

    A field of a null struct is missing, empty text isn't.
    """
    missing = [F.count_if(F.col(f).isNull()).alias(f"_{i}") for i, f in enumerate(fields)]
    counts = feed.groupBy("load_ts").agg(F.count("*").alias("n_rows"), *missing)
    one = [F.struct(F.lit(f).alias("field"), (F.col(f"_{i}") / F.col("n_rows")).alias("share_missing")) for i, f in enumerate(fields)]
    shares = counts.select("load_ts", "n_rows", F.inline(F.array(*one)))
    week = Window.partitionBy("field").orderBy("load_ts").rowsBetween(-before, -1)
    return shares.select(
        "load_ts", "field", "n_rows", "share_missing",
        F.percentile("n_rows", F.lit(0.5)).over(week).alias("usual_rows"),
        F.percentile("share_missing", F.lit(0.5)).over(week).alias("usual_share"),
    )


def search_queries(feed: DataFrame) -> DataFrame:
    """Each distinct search request and its rewrite in the service's OR syntax."""
    return feed.select("search_text").distinct().select("search_text", terms_to_or_query("search_text").alias("api_query"))


def keyword_counts(feed: DataFrame, hist: DataFrame) -> DataFrame:
    """For every term of every search request, the current versions naming it.

    Versions are first reduced to distinct names with a count, so the term match
    runs once per name rather than once per version.
    """
    terms = (
        feed.select("search_text").distinct()
        .select("search_text", F.explode(split_terms_column("search_text")).alias("term"))
    )
    names = (
        current_versions(hist).where(F.col("vacancy_name").isNotNull())
        .groupBy("vacancy_name").agg(F.count(F.lit(1)).alias("_n"))
    )
    hits = texts_containing_terms(names, "vacancy_name", terms, "term")
    counts = hits.groupBy("search_text", "term").agg(F.sum("_n").alias("_c"))
    return terms.join(counts, ["search_text", "term"], "left").select(
        "search_text", "term", F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("n_current")
    )


# --- jobs ------------------------------------------------------------------------------------


def _feed(spark, tables_dir):
    return TableSource(spark, tables_dir)("vacancy_feed")


def vacancies_matching_terms_job(spark: SparkSession, tables_dir: str, terms: str = DEFAULT_TERMS) -> DataFrame:
    return matching_terms(_feed(spark, tables_dir), terms)


def feed_for_employers_job(spark: SparkSession, tables_dir: str, employer_ids=("990001",)) -> DataFrame:
    return for_employers(_feed(spark, tables_dir), list(employer_ids))


def feed_first_pages_job(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return first_pages(_feed(spark, tables_dir), n)


def feed_exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicates(_feed(spark, tables_dir))


def feed_late_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_pages(_feed(spark, tables_dir))


def repeated_vacancy_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_keys(_feed(spark, tables_dir))


def vacancy_lifetimes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetimes(_feed(spark, tables_dir))


def employer_vacancy_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employer_churn(_feed(spark, tables_dir))


def approx_distinct_vacancies_per_employer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_vacancies_per_employer(_feed(spark, tables_dir))


def search_text_to_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_queries(_feed(spark, tables_dir))


def keyword_counts_by_term_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return keyword_counts(t("vacancy_feed"), t("vacancy_hist"))


def extract_field_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_health(_feed(spark, tables_dir).unionByName(TableSource(spark, tables_dir)("vacancy_feed_next")))
