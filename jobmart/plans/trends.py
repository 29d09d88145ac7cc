"""What the feed says about the market over time: pay, skills asked for, and repeated ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from jobmart.functions import exact_rounded_mean, int_or_null, midpoint, net_pay, simple_upper, tristate_flag
from jobmart.plans.dimensions import rate_history
from jobmart.sources import TableSource


# --- pay -------------------------------------------------------------------------------------


def rates_at(extracts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per extract and currency, the latest rate that was fetched by the extract's time.

    Rates hold until the next one of their currency, so each extract meets one of each.
    """
    until = F.lead("fetched_at").over(Window.partitionBy("currency_id").orderBy("fetched_at"))
    rates = rate_history(snapshots).select("currency_id", "currency_rub_rate", "fetched_at", until.alias("_until"))
    valid = (F.col("fetched_at") <= F.col("load_ts")) & (F.col("_until").isNull() | (F.col("_until") > F.col("load_ts")))
    return extracts.join(rates, valid).select("load_ts", "currency_id", "currency_rub_rate")


def pay_per_extract(feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per extract and vacancy id, the highest net pay that its rows offer, at the rates of that time."""
    rates = rates_at(feed.select("load_ts").distinct(), snapshots)
    rows = feed.where(F.col("id").isNotNull()).select(
        "load_ts", "id", F.col("salary.currency").alias("currency_id"), tristate_flag("salary.gross").alias("_gross"),
        midpoint(int_or_null("salary.from"), int_or_null("salary.to")).alias("_mid"))
    # A vacancy's equal offers within an extract count once, before the rates come in.
    offers = rows.groupBy("load_ts", "id", "currency_id", "_gross").agg(F.max("_mid").alias("_high"), F.min("_mid").alias("_low"))
    paid = offers.join(rates, ["load_ts", "currency_id"], "left")
    best = F.greatest(*[net_pay(mid, "currency_rub_rate", "_gross") for mid in ("_high", "_low")])
    return paid.groupBy("load_ts", "id").agg(F.max(best).alias("net_pay"))


def net_pay_trend(feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per extract: its vacancies, those with a known net pay, and the mean of it."""
    pay = pay_per_extract(feed, snapshots).groupBy("load_ts").agg(
        F.count("*").alias("n_vacancies"), F.count("net_pay").alias("n_paid"), F.sum("net_pay").alias("_sum"))
    mean = exact_rounded_mean(F.col("_sum"), F.col("n_paid"), 4)
    return feed.select("load_ts").distinct().join(pay, "load_ts", "left").select(
        "load_ts", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_vacancies", "n_paid")], mean.alias("avg_net"))


# --- skills ----------------------------------------------------------------------------------


def requirement_words(text: str) -> Column:
    """The distinct lower-case words of a requirement: runs of letters, combining marks and
    digits, without the tags that highlight search terms."""
    plain = F.regexp_replace(text, "</?highlighttext>", "")
    return F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1)))


def skill_demand_monthly(feed: DataFrame) -> DataFrame:
    """Per month and word, how many vacancies ask for it, and their share of those with requirements."""
    asked = feed.select(F.trunc("load_ts", "month").alias("month"), "id", F.col("snippet.requirement").alias("text")).where(
        F.col("id").isNotNull() & F.col("text").isNotNull())
    # Most vacancies say the same in many extracts; each text is taken apart once a month.
    texts = asked.distinct()
    total = texts.groupBy("month", "id").agg(F.lit(1)).groupBy("month").agg(F.count("*").alias("_all"))
    words = texts.select("month", "id", F.explode(requirement_words("text")).alias("word")).distinct()
    demand = words.groupBy("month", "word").agg(F.count("*").alias("n_vacancies"))
    return demand.join(total, "month").select("month", "word", "n_vacancies", (F.col("n_vacancies") / F.col("_all")).alias("share"))


def skill_pay(feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per word of the requirements, the mean net pay of vacancies with it and of all others.

    A vacancy counts once, with its latest extract that offers a net pay and the words of
    its rows there.
    """
    pay = pay_per_extract(feed, snapshots).where(F.col("net_pay").isNotNull())
    latest = pay.groupBy("id").agg(F.max_by(F.struct("load_ts", "net_pay"), "load_ts").alias("p")).select("id", "p.*")
    texts = feed.select("load_ts", "id", F.col("snippet.requirement").alias("text")).distinct()
    words = latest.join(texts, ["load_ts", "id"]).select("id", "net_pay", F.explode(requirement_words("text")).alias("word")).distinct()
    having = words.groupBy("word").agg(F.count("*").alias("n_with"), F.sum("net_pay").alias("_with"))
    whole = latest.agg(F.struct(F.count("*").alias("n"), F.sum("net_pay").alias("sum"))).scalar()
    out = having.withColumn("_all", whole).withColumn("n_without", F.col("_all.n") - F.col("n_with"))
    return out.select(
        "word", "n_with", exact_rounded_mean(F.col("_with"), F.col("n_with"), 4).alias("avg_with"), "n_without",
        exact_rounded_mean(F.col("_all.sum") - F.col("_with"), F.col("n_without"), 4).alias("avg_without"))


# --- repeated ads ----------------------------------------------------------------------------


def vacancy_reposts(feed: DataFrame) -> DataFrame:
    """Vacancies that repeat an ad (employer, area and title) of one that had ended before.

    Within an ad, ids only matter by the extracts that they start and end with.  So each ad
    keeps one row per extract, in order of time, and a vacancy takes what stands just before
    its start.  No two vacancies are compared with each other.
    """
    title = F.trim(F.regexp_replace(simple_upper("name"), " +", " "))
    rows = feed.where(F.col("id").isNotNull()).groupBy(
        "id", F.col("employer.id").alias("employer"), F.col("area.id").alias("area"), title.alias("title")
    ).agg(F.min("load_ts").alias("_from"), F.max("load_ts").alias("_to"))
    spans = rows.groupBy("id").agg(F.min("_from").alias("first_load_ts"), F.max("_to").alias("last_load_ts"))
    ad = ["employer", "area", "title"]
    ads = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in ad)).select("id", *ad).join(spans, "id")
    ended = ads.groupBy(*ad, F.col("last_load_ts").alias("at")).agg(F.min("id").alias("_id"))
    started = ads.select(*ad, F.col("first_load_ts").alias("at")).distinct()
    events = ended.select(*ad, "at", F.struct(F.col("at").alias("last"), F.col("_id").alias("id")).alias("_end")).unionByName(
        started.withColumn("_end", F.lit(None)), allowMissingColumns=True)
    # A start comes before ends of the same extract, which it doesn't follow.
    order = Window.partitionBy(*ad).orderBy("at", F.col("_end").isNotNull())
    known = events.withColumn("_previous", F.last("_end", ignorenulls=True).over(order)).where(
        F.col("_end").isNull() & F.col("_previous").isNotNull())
    found = ads.join(known.select(*ad, F.col("at").alias("first_load_ts"), "_previous"), [*ad, "first_load_ts"])
    latest = found.groupBy("id", "first_load_ts", "_previous.last").agg(F.min("_previous.id").alias("previous_id"))
    best = latest.groupBy("id", "first_load_ts").agg(F.max_by(F.struct("previous_id", "last"), "last").alias("p"))
    return best.select("id", "first_load_ts", "p.previous_id", F.col("p.last").alias("previous_last_load_ts"))


# --- how long ads stay ------------------------------------------------------------------------


def listing_survival(feed: DataFrame) -> DataFrame:
    """The share of vacancies still listed after so many days, with and without published pay
    (a Kaplan-Meier estimate, in which listings that still run count up to their age).

    Vacancies of the first extract are left out, as nobody knows when they began.
    """
    ends = feed.agg(F.struct(F.min("load_ts").alias("first"), F.max("load_ts").alias("last"))).scalar()
    bound = F.coalesce(int_or_null("salary.from"), int_or_null("salary.to"))
    listings = feed.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("load_ts").alias("_from"), F.max("load_ts").alias("_to"), F.bool_or(bound.isNotNull()).alias("has_pay"))
    lengths = listings.withColumn("_feed", ends).where(F.col("_from") > F.col("_feed.first")).groupBy(
        "has_pay", (F.date_diff("_to", "_from") + 1).alias("days")
    ).agg(F.count("*").alias("_all"), F.count_if(F.col("_to") < F.col("_feed.last")).alias("n_ended"))
    # One row per length in days from here on.
    by_length = Window.partitionBy("has_pay").orderBy("days")
    at_risk = F.sum("_all").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    staying = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return lengths.withColumn("n_at_risk", at_risk).where("n_ended > 0").select(
        "has_pay", "days", "n_at_risk", "n_ended", staying.alias("still_listed"))


# --- jobs ------------------------------------------------------------------------------------


def net_pay_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return net_pay_trend(t("vacancy_feed"), t("currency_snapshots"))


def skill_demand_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skill_demand_monthly(TableSource(spark, tables_dir)("vacancy_feed"))


def skill_pay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    return skill_pay(t("vacancy_feed"), t("currency_snapshots"))


def vacancy_reposts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacancy_reposts(TableSource(spark, tables_dir)("vacancy_feed"))


def listing_survival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_survival(TableSource(spark, tables_dir)("vacancy_feed"))
