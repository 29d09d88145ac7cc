"""Allowing and blocking web pages by their addresses.

Rules decide the addresses that they fit.  All others are judged by two character
models, one of allowed and one of blocked addresses.  A model predicts each character
from up to four before it, mixing longer contexts with shorter ones by how often they
were seen.  The mean difference of the log-likelihoods over an address is compared
with a threshold calibrated on addresses that the models have not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from jobmart.sources.tables import read_table
from jobmart.storage import TableStore

#: Verdict and rule; a rule is a host and the beginning of a path.
RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
)
#: Characters of context, and how many observations the shorter context is worth.
CONTEXT, PRIOR = 4, 2.0
ALPHABET = 256
#: One decided address in so many calibrates the threshold instead of teaching the models.
CALIBRATION = 5
#: Steps of the threshold, in nats a character.
STEP = 0.02

_BEFORE, _END = "\u0002", "\u0003"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as lower case) and path; both empty without `://`."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return _lower_ascii(host), path


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Rule and verdict of the longest rule that fits a host or its parents, else nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        at = text.index("/")
        fits = ((host == text[:at]) | host.endswith("." + text[:at])) & path.startswith(text[at:])
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _characters(addresses: DataFrame) -> DataFrame:
    """A row for each character of an address and its end, with the context before it."""
    padded = F.split(F.concat(F.lit(_BEFORE * CONTEXT), "address", F.lit(_END)), "")
    return addresses.withColumn("_all", padded).select(
        *addresses.columns,
        F.explode(F.transform(
            F.sequence(F.lit(1), F.size("_all") - CONTEXT), lambda i: F.array_join(F.slice("_all", i, CONTEXT + 1), "")
        )).alias("gram"),
    )


def _log_ratios(grams: DataFrame) -> DataFrame:
    """For each gram (context and character): log-likelihood if allowed, less that if blocked."""
    at = F.lit(CONTEXT + 1) - F.col("k")
    spread = grams.select("*", F.explode(F.sequence(F.lit(0), F.lit(CONTEXT))).alias("k")).withColumns(
        {"context": F.substr("gram", at, F.col("k")), "next": F.substr("gram", F.lit(CONTEXT + 1))}
    )
    cells = spread.groupBy("k", "context", "next").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    totals = cells.groupBy("k", "context").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    orders = (
        spread.select("gram", "k", "context", "next").join(cells, ["k", "context", "next"]).join(totals, ["k", "context"])
        .groupBy("gram").agg(F.array_sort(F.collect_list(F.struct("k", "good", "all_good", "bad", "all_bad"))).alias("orders"))
    )

    def likelihood(seen: str, total: str) -> Column:
        return F.aggregate(
            "orders", F.lit(1.0 / ALPHABET),
            lambda shorter, o: (o[seen] + F.lit(PRIOR) * shorter) / (o[total] + F.lit(PRIOR)),
        )

    return orders.select("gram", (F.log(likelihood("good", "all_good")) - F.log(likelihood("bad", "all_bad"))).alias("ratio"))


def _threshold(scores: DataFrame) -> float:
    """The score from which on an address is allowed: the step with the smallest sum of
    both error rates on the calibration addresses; 0 without addresses of both kinds."""
    bins = scores.groupBy(F.floor(F.col("score") / STEP).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("good"), F.count_if(F.col("verdict") == "block").alias("bad")
    ).orderBy("bin").collect()  # scores are bounded, and so are the steps between them
    good, bad = sum(r["good"] for r in bins), sum(r["bad"] for r in bins)
    if not good or not bad:
        return 0.0
    lost, kept, options = 0, bad, []
    for r in bins:
        options.append((lost / good + kept / bad, abs(r["bin"] * STEP), r["bin"] * STEP))
        lost, kept = lost + r["good"], kept - r["bad"]
    return float(min(options)[2])


def judge_pages(pages: DataFrame, store: TableStore, rules=RULES) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict` and `score` for every row of `pages`.

    `rule` is null where no rule fits, and `score` (nats a character, positive for
    addresses that look allowed) where one does.  A null url or one without `://` has an
    empty address, which is judged like others.  Without decided addresses of both kinds
    the models are equal and everything is allowed.  Null or repeated ids are judged row
    by row; other columns are not read.
    """
    host, path = address_parts(F.col("url").cast("string"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), F.coalesce(
        _lower_ascii(F.regexp_extract(F.col("url").cast("string"), "^(?s:.*?)://(?s:(.*))$", 1)), F.lit("")
    ).alias("address"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = store.write(rows.withColumns({"rule": rule, "verdict": verdict}), "addresses")

    calibrates = F.pmod(F.xxhash64("address"), F.lit(CALIBRATION)) == 0
    # Addresses that differ only in case share a score, though a rule may fit just some of them.
    distinct = rows.groupBy("address").agg(F.max("verdict").alias("verdict"), F.bool_or(F.col("verdict").isNull()).alias("open"))
    teaches = {
        name: F.when((F.col("verdict") == kind) & ~calibrates, 1).otherwise(0)
        for name, kind in (("good", "allow"), ("bad", "block"))
    }
    counted = _characters(distinct.withColumns(teaches)).groupBy("gram").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    ratios = store.write(_log_ratios(store.write(counted, "characters")), "ratios")
    judged = distinct.filter(F.col("open") | calibrates)
    scores = store.write(
        _characters(judged).join(ratios, "gram").groupBy("address").agg(
            F.avg("ratio").alias("score"), F.max("verdict").alias("verdict"), F.bool_or("open").alias("open")
        ), "scores",
    )
    threshold = _threshold(scores.filter(F.col("verdict").isNotNull() & calibrates))
    open_cases = scores.filter("open").select("address", "score")
    return rows.join(open_cases, "address", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("score")).alias("score"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all addresses of the `pages` table."""
    return judge_pages(read_table(spark, tables_dir, "pages"), TableStore.for_job(spark, "page_verdicts"))
