"""Matching texts against a table of search terms, case-insensitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from jobmart.functions import simple_upper


def split_terms_column(text: str):
    """Comma-separated terms of a text column: trimmed of white space, empties dropped,
    repeats within the text removed."""
    parts = F.transform(F.split(F.col(text), ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def texts_containing_terms(texts: DataFrame, text: str, terms: DataFrame, term: str) -> DataFrame:
    """Pairs (text row, term) where the upper-cased text contains the upper-cased term.

    `texts` should already be reduced to distinct texts with any weights as extra
    columns; every column of both sides is kept.  Each text is cut into its substrings
    of the lengths that terms have, and those meet the terms in an equi-join, so the
    work does not multiply texts by terms.
    """
    t = terms.withColumn("_uterm", simple_upper(term))
    x = texts.withColumn("_utext", simple_upper(text))
    t = t.withColumn("_len", F.length("_uterm")).where(F.col("_len") > 0)
    # Distinct term lengths: at most the length of the longest term, a short list.
    lengths = sorted(r[0] for r in t.select("_len").distinct().collect())
    subs = (
        x.withColumn("_len", F.explode(F.array(*[F.lit(n) for n in lengths])))
        .where(F.col("_len") <= F.length("_utext"))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), F.length("_utext") - F.col("_len") + 1)))
        .withColumn("_uterm", F.substring(F.col("_utext"), F.col("_start"), F.col("_len")))
        .drop("_start")
        .dropDuplicates()
    )
    return subs.join(t, ["_uterm", "_len"]).drop("_utext", "_uterm", "_len")
