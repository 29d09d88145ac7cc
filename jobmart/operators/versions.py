"""Operators over a stored versioned history, one window per vacancy key.

Windows are partitioned by `vacancy_rk`, whose size is the number of stored
versions of one vacancy: distinct states, not raw feed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from jobmart.functions import ntz, open_end
from jobmart.schemas import VACANCY_COLUMNS

KEY = "vacancy_rk"


def _newest_first():
    return Window.partitionBy(KEY).orderBy(F.desc("valid_from_dttm"))


def _oldest_first():
    return Window.partitionBy(KEY).orderBy("valid_from_dttm")


def version_rank(hist: DataFrame) -> DataFrame:
    """Every row with its rank (1 = newest start), open flag and per-key counts."""
    whole = Window.partitionBy(KEY)
    is_open = F.col("valid_to_dttm") == open_end()
    return hist.select(
        KEY,
        "valid_from_dttm",
        F.row_number().over(_newest_first()).cast("int").alias("version_rank"),
        is_open.alias("is_open"),
        F.count(F.lit(1)).over(whole).alias("n_versions"),
        F.count(F.when(is_open, 1)).over(whole).alias("n_open"),
    )


def close_second_newest(hist: DataFrame, close_ts: str) -> DataFrame:
    """The whole history with each key's second-newest version closed at `close_ts`
    if it is still open; open rows of rank three or more stay open."""
    rank = F.row_number().over(_newest_first())
    is_open = F.col("valid_to_dttm") == open_end()
    return hist.withColumn(
        "valid_to_dttm", F.when((rank == 2) & is_open, ntz(close_ts)).otherwise(F.col("valid_to_dttm"))
    ).select(*VACANCY_COLUMNS)


def repair_versions(hist: DataFrame) -> DataFrame:
    """Every version but a key's latest ends exactly where its successor starts."""
    nxt = F.lead("valid_from_dttm").over(_oldest_first())
    return hist.withColumn("valid_to_dttm", F.coalesce(nxt, F.col("valid_to_dttm"))).select(*VACANCY_COLUMNS)


def integrity_audit(hist: DataFrame) -> DataFrame:
    """Keys with other than one open version or with versions overlapping their successor."""
    nxt = F.lead("valid_from_dttm").over(_oldest_first())
    rows = hist.select(KEY, "valid_from_dttm", "valid_to_dttm", nxt.alias("_next"))
    excess = F.when(
        F.col("_next").isNotNull() & (F.col("valid_to_dttm") > F.col("_next")),
        F.timestamp_diff("MICROSECOND", F.col("_next"), F.col("valid_to_dttm")),
    )
    return (
        rows.withColumn("_excess", excess)
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count(F.when(F.col("valid_to_dttm") == open_end(), 1)).alias("n_open"),
            F.count("_excess").alias("n_overlaps"),
            F.max("_excess").alias("max_overlap_us"),
        )
        .where((F.col("n_open") != 1) | (F.col("n_overlaps") > 0))
    )


def as_of(hist: DataFrame, at: str) -> DataFrame:
    """Versions valid at a moment (start <= at < end), with the count per key."""
    t = ntz(at)
    rows = hist.where((F.col("valid_from_dttm") <= t) & (t < F.col("valid_to_dttm")))
    return rows.select(
        KEY, "valid_from_dttm", "valid_to_dttm", "vacancy_id", "vacancy_name", "vacancy_sal_from",
        "vacancy_sal_to", "employer_rk", "currency_rk", "location_rk",
        F.count(F.lit(1)).over(Window.partitionBy(KEY)).alias("n_valid"),
    )


def salary_changes(hist: DataFrame) -> DataFrame:
    """Consecutive versions whose bounds, currency or gross flag differ (NULLs equal)."""
    w = _oldest_first()
    cols = ["vacancy_sal_from", "vacancy_sal_to", "currency_rk", "vacancy_sal_gross_flg"]
    prev = {c: F.lag(c).over(w) for c in cols}
    rows = hist.select(KEY, "valid_from_dttm", *cols, *[prev[c].alias(f"_p_{c}") for c in cols],
                       F.row_number().over(w).alias("_rn"))
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    return rows.where((F.col("_rn") > 1) & differs).select(
        KEY,
        "valid_from_dttm",
        F.col("_p_vacancy_sal_from").alias("old_sal_from"),
        F.col("_p_vacancy_sal_to").alias("old_sal_to"),
        F.col("_p_currency_rk").alias("old_currency_rk"),
        F.col("vacancy_sal_from").alias("new_sal_from"),
        F.col("vacancy_sal_to").alias("new_sal_to"),
        F.col("currency_rk").alias("new_currency_rk"),
    )


def open_per_day(hist: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per day and employer: versions valid at noon, and distinct vacancies among them.

    Each version is expanded only over the days it spans inside the window, then
    counted with a partial aggregation.
    """
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    start = F.greatest(F.to_date("valid_from_dttm"), lo)
    end = F.least(F.to_date("valid_to_dttm"), hi)
    days = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    noon = F.timestamp_add("HOUR", F.lit(12), F.col("day").cast("timestamp_ntz"))
    expanded = hist.select("employer_rk", KEY, "valid_from_dttm", "valid_to_dttm", F.explode(days).alias("day"))
    valid = expanded.where((F.col("valid_from_dttm") <= noon) & (noon < F.col("valid_to_dttm")))
    return valid.groupBy("day", "employer_rk").agg(
        F.count(F.lit(1)).alias("n_open"), F.count_distinct(KEY).alias("n_vacancies")
    )


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions that differ between two snapshots of the history (NULLs equal): added,
    removed, closed, reopened or otherwise altered.  Copies of a version count once."""
    key = [KEY, "valid_from_dttm"]
    state = F.struct(*(c for c in VACANCY_COLUMNS if c not in key))
    old, new = (
        df.dropDuplicates(key).select(*key, F.col("valid_to_dttm").alias(f"{name}_valid_to"), state.alias(f"_{name}"))
        for df, name in ((before, "old"), (after, "new"))
    )
    was_open, is_open = F.col("old_valid_to") == open_end(), F.col("new_valid_to") == open_end()
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(was_open & ~is_open, "closed")
        .when(~was_open & is_open, "reopened")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "altered")
    )
    return old.join(new, key, "full").select(*key, change.alias("change"), "old_valid_to", "new_valid_to").where(
        F.col("change").isNotNull()
    )


def versions_in(hist: DataFrame, keys: DataFrame) -> DataFrame:
    """History rows whose (vacancy_rk, valid_from_dttm) is among `keys` (a semi-join)."""
    return hist.join(keys.select(KEY, "valid_from_dttm"), [KEY, "valid_from_dttm"], "left_semi")


def undo_since(hist: DataFrame, moment: str) -> DataFrame:
    """The history without versions that start after `moment`; those closed later are open again."""
    at = ntz(moment)
    end = F.when(F.col("valid_to_dttm") > at, open_end()).otherwise(F.col("valid_to_dttm"))
    return hist.where(F.col("valid_from_dttm") <= at).withColumn("valid_to_dttm", end).select(*VACANCY_COLUMNS)


def employer_moves(hist: DataFrame, other: DataFrame) -> DataFrame:
    """Versions whose employer differs from that of the version before.  `in_compat` tells
    whether `other` has a version of that vacancy and employer that starts within a second."""
    before = F.struct(F.lag("employer_rk").over(_oldest_first()).alias("rk"), F.lag("valid_from_dttm").over(_oldest_first()).alias("at"))
    moves = hist.select(KEY, "valid_from_dttm", before.alias("_before"), "employer_rk").where(
        F.col("_before.at").isNotNull() & ~F.col("_before.rk").eqNullSafe(F.col("employer_rk")))
    starts = other.select(KEY, "employer_rk", F.col("valid_from_dttm").alias("_start"))
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col("valid_from_dttm"), F.col("_start")))
    # Versions of a vacancy are few, so each move meets only a handful of starts.
    return moves.join(starts, [KEY, "employer_rk"], "left").groupBy(
        KEY, "valid_from_dttm", F.col("_before.rk").alias("old_employer_rk"), F.col("employer_rk").alias("new_employer_rk")
    ).agg(F.coalesce(F.max(apart < 1_000_000), F.lit(False)).alias("in_compat"))


def close_unlisted(hist: DataFrame, feed: DataFrame, patience: int = 7) -> DataFrame:
    """The whole history, with the open versions of vacancies closed that none of the last
    `patience` extracts lists, rejected and late rows included.

    They end at the first extract without the vacancy, which is the feed's first one if none
    lists it.  Without extracts nothing is closed.
    """
    extracts = feed.select("load_ts").distinct()
    first = extracts.agg(F.min("load_ts")).scalar()
    recent = extracts.orderBy(F.desc("load_ts")).limit(patience).agg(F.min("load_ts")).scalar()
    # One row per extract, so a window over all of them stays small.
    following = extracts.select(F.col("load_ts").alias("_last"), F.lead("load_ts").over(Window.orderBy("load_ts")).alias("_next"))
    listed = feed.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("vacancy_id")).agg(F.max("load_ts").alias("_last"))
    gone_at = F.when(F.col("_last").isNull(), first).when(F.col("_last") < recent, F.col("_next"))
    end = F.when(F.col("valid_to_dttm") == open_end(), F.coalesce(gone_at, "valid_to_dttm")).otherwise(F.col("valid_to_dttm"))
    seen = hist.join(listed.join(following, "_last"), "vacancy_id", "left")
    return seen.withColumn("valid_to_dttm", end).select(*VACANCY_COLUMNS)
