"""Versioned history (SCD type 2) maintained with set operations.

Extracts are applied in load order, and within an extract rows apply in
(search_text, page, position) order.  Rather than looping over extracts, both
rules below are restated so that one pass over all extracts gives the same
history as applying them one at a time:

compat   A row becomes a version when no earlier row or stored version of its
         key holds the same tracked state (all versions compared, closed ones
         too).  So the versions are exactly the first arrivals of each state
         not already stored: one aggregation by state.  After each extract, a
         key's second-newest version is closed if still open.  A version is
         second-newest right after the extract that brought its successor,
         unless that extract also brought the successor's successor; the newest
         stored version's predecessor is second-newest after the first extract,
         unless that extract brought the key a new version.  Each version is
         therefore closed at most once, at a moment read off its neighbours.

strict   A row becomes a version when it differs from its key's previous row
         (the stored current version comes first).  Rows are first compared
         inside each (key, extract), so a key with many rows is spread over as
         many tasks as it fills extracts.  Only rows that differ from the one
         before, and each extract's first, go on to be compared across extracts.
         Every version ends where its successor starts.

The k-th new version of a key within one extract starts k microseconds after
the extract's load time, keeping (key, start) unique.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from jobmart.config import CLOSE_DELAY
from jobmart.functions import audit_date, ntz, open_end, surrogate_key
from jobmart.schemas import TRACKED_COMPAT, TRACKED_STRICT, VACANCY_COLUMNS

ORDER = ["search_text", "page", "position"]
KEY = "vacancy_rk"
_CLOSE_US = int(CLOSE_DELAY.total_seconds() * 1_000_000)
#: Makes every int positive, and ten digits are then enough for it.
_INT_SHIFT, _PLACES = 2**31 + 1, Decimal(10**10)
#: Keys that follow from ids in the feed.  The ids are much shorter, so they are shuffled instead.
FEED_IDS = {"employer_rk": "_employer_id", "currency_rk": "_currency", "location_rk": "_area_id"}


def _plus_us(ts: Column, us) -> Column:
    return F.timestamp_add("MICROSECOND", us if isinstance(us, Column) else F.lit(us), ts)


def _sent_at() -> Column:
    """load_ts, page and position as one number that sorts as they do, NULLs first."""
    seconds = (F.col("load_ts") - ntz("1970-01-01 00:00:00")).cast("interval second").cast("decimal(18,6)")
    micros = (seconds * F.lit(1_000_000)).cast("decimal(18,0)")
    page, position = (F.coalesce(F.col(c).cast("long") + _INT_SHIFT, F.lit(0)).cast("decimal(10,0)") for c in ("page", "position"))
    return micros * F.lit(_PLACES * _PLACES) + page * F.lit(_PLACES) + position


def _with_keys(rows: DataFrame) -> DataFrame:
    """Puts keys in the place of the feed's ids, where rows carry those."""
    ids = {key: i for key, i in FEED_IDS.items() if i in rows.columns}
    stored = {key: [F.col(key)] if key in rows.columns else [] for key in ids}
    return rows.withColumns({key: F.coalesce(*stored[key], surrogate_key(i)) for key, i in ids.items()}).drop(*ids.values())


def without_repeats(rows: DataFrame) -> DataFrame:
    """Of accepted feed rows that differ only in when and where on the result pages they were sent, the first."""
    return _with_keys(_first_sent(rows))


def _first_sent(rows: DataFrame) -> DataFrame:
    """The rows of `without_repeats`, with ids in the place of the keys in `FEED_IDS` where the feed has them.

    The smallest number is found while rows are read, in a hash table; for the smallest
    struct Spark would sort the whole feed first, on disk where memory is short.  The key
    and the day follow from other columns, so they are added afterwards.
    """
    same = [*(c for c in TRACKED_COMPAT if c != KEY), "source", "employer_rk", "search_text"]
    same = [i if (i := FEED_IDS.get(c)) in rows.columns else c for c in same]
    first = rows.groupBy(*same).agg(F.min("load_ts").alias("load_ts"), F.min(_sent_at()).alias("_sent_at")).withColumns(
        {KEY: surrogate_key("vacancy_id"), "processed_dt": audit_date("load_ts")})
    place = F.pmod("_sent_at", F.lit(_PLACES * _PLACES))
    page, position = F.floor(place / F.lit(_PLACES)), F.pmod(place, F.lit(_PLACES))
    return first.withColumns({name: (F.nullif(n.cast("long"), F.lit(0)) - _INT_SHIFT).cast("int")
                              for name, n in (("page", page), ("position", position))}).drop("_sent_at")


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Of accepted feed rows, the first of each tracked state: all that `apply_compat` needs."""
    rest = [c for c in VACANCY_COLUMNS if c not in TRACKED_COMPAT and c not in ("valid_from_dttm", "valid_to_dttm")]
    first = F.min(F.struct("load_ts", *ORDER, *rest)).alias("_first")
    return without_repeats(rows).groupBy(*TRACKED_COMPAT).agg(first).select(*TRACKED_COMPAT, "_first.*")


@dataclass
class Scd2Result:
    """The new history, plus the inserted rows and closing moments per version."""

    history: DataFrame
    versions: DataFrame  # every version with `_ext` (its extract, NULL if stored) and `_closed_at`


def apply_compat(history: DataFrame, rows: DataFrame, extracts: DataFrame) -> Scd2Result:
    """Apply accepted feed rows to the history with the compat rule.

    `rows`: accepted rows with the vacancy columns (processed_dt, source, ...) and
    load_ts, search_text, page, position.  `extracts`: one row per extract
    (`load_ts`), including extracts whose rows were all rejected.
    """
    payload = [c for c in VACANCY_COLUMNS if c not in TRACKED_COMPAT and c not in ("valid_from_dttm", "valid_to_dttm")]
    arrived = _first_sent(rows).withColumnRenamed("load_ts", "_ext").withColumn("valid_to_dttm", open_end())
    # One shuffle by key serves the search for known states, the start numbering and the
    # windows over a key's versions.
    versions = history.select(*VACANCY_COLUMNS).unionByName(arrived, allowMissingColumns=True).repartition(KEY)
    versions = _with_keys(versions)
    w_state = Window.partitionBy(*TRACKED_COMPAT).orderBy("_ext", *ORDER, *payload)
    versions = versions.withColumn("_nth", F.row_number().over(w_state)).where(F.col("_ext").isNull() | (F.col("_nth") == 1))
    # Two states first seen at the same position only happen with copies saved
    # twice; ordering on the state keeps the numbering deterministic.
    w_new = Window.partitionBy(KEY, "_ext").orderBy(*ORDER, *TRACKED_COMPAT)
    k = F.row_number().over(w_new) - 1
    versions = versions.withColumn(
        "valid_from_dttm", F.coalesce(F.col("valid_from_dttm"), _plus_us(F.col("_ext"), k))
    ).drop(*ORDER, "_nth")

    # The first extract's time, as a scalar subquery evaluated once.
    first_extract = extracts.agg(F.min("load_ts")).scalar()
    w = Window.partitionBy(KEY).orderBy("valid_from_dttm")
    whole = Window.partitionBy(KEY)
    v = (
        versions.withColumn("_e1", first_extract)
        .withColumn("_p", F.row_number().over(w))
        .withColumn("_s", F.count(F.when(F.col("_ext").isNull(), 1)).over(whole))
        .withColumn("_first_new", F.min("_ext").over(whole))
        .withColumn("_next_from", F.lead("valid_from_dttm", 1).over(w))
        .withColumn("_next_ext", F.lead("_ext", 1).over(w))
        .withColumn("_next2_ext", F.lead("_ext", 2).over(w))
    )
    after_successor = F.when(
        F.col("_next_ext").isNotNull()
        & (F.col("_next2_ext").isNull() | (F.col("_next2_ext") != F.col("_next_ext"))),
        F.col("_next_ext"),
    )
    after_first = F.when(
        F.col("_next_from").isNotNull()
        & F.col("_next_ext").isNull()
        & (F.col("_p") + 1 == F.col("_s"))
        & F.col("_e1").isNotNull()
        & (F.col("_first_new").isNull() | (F.col("_first_new") != F.col("_e1"))),
        F.col("_e1"),
    )
    closing_extract = F.coalesce(after_successor, after_first)
    is_open = F.col("valid_to_dttm") == open_end()
    v = v.withColumn("_closed_by", F.when(is_open, closing_extract))
    v = v.withColumn(
        "valid_to_dttm",
        F.when(F.col("_closed_by").isNotNull(), _plus_us(F.col("_closed_by"), _CLOSE_US)).otherwise(
            F.col("valid_to_dttm")
        ),
    )
    versions_out = v.select(*VACANCY_COLUMNS, "_ext", "_closed_by", "_s", "_first_new")
    return Scd2Result(history=versions_out.select(*VACANCY_COLUMNS), versions=versions_out)


def apply_strict(history: DataFrame, rows: DataFrame) -> Scd2Result:
    """Apply accepted feed rows with the strict rule (employer tracked, each row
    compared with its key's previous row, versions end at the successor's start)."""
    payload = [c for c in VACANCY_COLUMNS if c not in TRACKED_STRICT and c not in ("valid_from_dttm", "valid_to_dttm")]
    tracked = [c for c in TRACKED_STRICT if c != KEY]  # only rows of one key are compared
    ids = {key: i for key, i in FEED_IDS.items() if i in rows.columns}
    short = [ids.get(c, c) for c in tracked]  # ids are shuffled in the place of their keys
    state = F.struct(*tracked).alias("_state")
    differs = ~F.col("_state").eqNullSafe(F.col("_before"))

    # Leaving out rows that repeat the one before them does not alter what later rows follow.
    in_extract = Window.partitionBy("vacancy_id", "load_ts").orderBy(*ORDER, "_state")
    sent = rows.select("load_ts", *ORDER, *payload, *short).repartition("vacancy_id", "load_ts")
    arrived = (
        sent.withColumns({key: surrogate_key(i) for key, i in ids.items()})
        .select("vacancy_id", "load_ts", *ORDER, *payload, *ids.values(), state)
        .withColumns({"_before": F.lag("_state").over(in_extract), "_nth": F.row_number().over(in_extract)})
        .where(differs)
        .select(surrogate_key("vacancy_id").alias(KEY), F.col("load_ts").alias("_ext"), "_nth", *payload, *ids.values(),
                *(f"_state.{c}" for c in tracked if c not in ids))
    )
    # Stored versions come first; without a start, none is the latest.
    has_start = F.when(F.col("valid_from_dttm").isNotNull(), 0)
    stored = history.select(KEY, "valid_from_dttm", has_start.alias("_nth"), *payload, *tracked)
    # One shuffle by key serves all windows from here on.
    in_time = Window.partitionBy(KEY).orderBy("_ext", "_nth", "valid_from_dttm")
    versions = (
        _with_keys(stored.unionByName(arrived, allowMissingColumns=True).repartition(KEY))
        .select(KEY, "valid_from_dttm", "_ext", "_nth", *payload, state)
        .withColumns({"_before": F.lag("_state").over(in_time), "_before_nth": F.lag("_nth").over(in_time)})
        .where(F.col("_ext").isNull() | F.col("_before_nth").isNull() | differs)
        .select(KEY, "valid_from_dttm", "_ext", "_nth", *payload, "_state.*")
    )
    k = F.row_number().over(Window.partitionBy(KEY, "_ext").orderBy("_nth")) - 1
    versions = versions.withColumn("valid_from_dttm", F.coalesce("valid_from_dttm", _plus_us(F.col("_ext"), k)))
    w = Window.partitionBy(KEY).orderBy("valid_from_dttm")
    v = versions.withColumn("valid_to_dttm", F.coalesce(F.lead("valid_from_dttm").over(w), open_end()))
    versions_out = v.select(*VACANCY_COLUMNS, "_ext")
    return Scd2Result(history=versions_out.select(*VACANCY_COLUMNS), versions=versions_out)
