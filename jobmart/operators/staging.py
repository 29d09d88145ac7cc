"""Mapping raw payloads to typed warehouse columns (no validation yet).

Each mapper keeps the raw fields that validation needs under a leading
underscore, so the checks in `integrity` can run on the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from jobmart.config import AREA_MAX_DEPTH, NULL_TEXT, SOURCE_TAG
from jobmart.functions import (
    audit_date,
    decimal_or_null,
    int_or_null,
    reciprocal_rate,
    surrogate_key,
    tristate_flag,
)


def _none_text(c: Column, compat: bool) -> Column:
    """compat stores a JSON null as the text 'None'; strict keeps the NULL."""
    return F.coalesce(c, F.lit(NULL_TEXT)) if compat else c


# --- vacancies ---------------------------------------------------------------------------

STAGE_VACANCY_COLUMNS = [
    "load_ts", "search_text", "page", "position", "processed_dt", "source", "vacancy_id",
    "vacancy_rk", "vacancy_name", "vacancy_url", "vacancy_sal_from", "vacancy_sal_to",
    "employer_rk", "currency_rk", "location_rk", "vacancy_sal_gross_flg",
]


def map_vacancy_items(feed: DataFrame) -> DataFrame:
    """Feed items as typed vacancy columns, plus the raw fields validation reads.

    Keys are the MD5 of the tag and the natural id, NULL for a NULL id; bounds
    become ints only when the text is a whole number inside the int range.
    """
    return feed.select(
        "load_ts",
        "search_text",
        "page",
        "position",
        audit_date("load_ts").alias("processed_dt"),
        F.lit(SOURCE_TAG).alias("source"),
        F.col("id").alias("vacancy_id"),
        surrogate_key("id").alias("vacancy_rk"),
        F.col("name").alias("vacancy_name"),
        F.col("alternate_url").alias("vacancy_url"),
        int_or_null(F.col("salary.from")).alias("vacancy_sal_from"),
        int_or_null(F.col("salary.to")).alias("vacancy_sal_to"),
        surrogate_key(F.col("employer.id")).alias("employer_rk"),
        surrogate_key(F.col("salary.currency")).alias("currency_rk"),
        surrogate_key(F.col("area.id")).alias("location_rk"),
        tristate_flag(F.col("salary.gross")).alias("vacancy_sal_gross_flg"),
        F.col("employer.id").alias("_employer_id"),
        F.col("area.id").alias("_area_id"),
        F.col("salary.currency").alias("_currency"),
        F.col("salary.from").alias("_sal_from_text"),
        F.col("salary.to").alias("_sal_to_text"),
    )


def stage_vacancies(feed: DataFrame) -> DataFrame:
    """One typed row per feed row, repeats kept, before any validation."""
    return map_vacancy_items(feed).select(*STAGE_VACANCY_COLUMNS)


# --- employers ---------------------------------------------------------------------------

def map_employer_docs(docs: DataFrame) -> DataFrame:
    """Employer documents as typed employer columns (NULLs kept), plus raw fields."""
    return docs.select(
        "fetched_at",
        audit_date("fetched_at").alias("processed_dt"),
        F.lit(SOURCE_TAG).alias("source"),
        F.col("id").alias("employer_id"),
        surrogate_key("id").alias("employer_rk"),
        F.col("name").alias("employer_name"),
        F.col("site_url").alias("employer_url"),
        surrogate_key(F.col("area.id")).alias("location_rk"),
        F.col("area.id").alias("_area_id"),
    )


def stage_employers(docs: DataFrame) -> DataFrame:
    return map_employer_docs(docs).drop("_area_id")


# --- currencies --------------------------------------------------------------------------

def explode_currency_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per dictionary entry: fetched_at, position (0-based), code, name, rate text."""
    return snapshots.select(
        "fetched_at", F.posexplode("currency").alias("position", "entry")
    ).select(
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.col("entry.code").alias("code"),
        F.col("entry.name").alias("name"),
        F.col("entry.rate").alias("rate_text"),
    )


def map_currency_entries(entries: DataFrame, scale: int = 2, int_digits: int = 3) -> DataFrame:
    """Entries as typed currency columns; the stored rate is roubles per unit, the
    reciprocal of the quoted units per rouble, rounded half away from zero."""
    rate = decimal_or_null("rate_text")
    return entries.select(
        "fetched_at",
        "position",
        audit_date("fetched_at").alias("processed_dt"),
        F.lit(SOURCE_TAG).alias("source"),
        F.col("code").alias("currency_id"),
        surrogate_key("code").alias("currency_rk"),
        F.col("name").alias("currency_name"),
        "rate_text",
        rate.alias("_rate"),
        reciprocal_rate(rate, scale, int_digits).alias("currency_rub_rate"),
    )


def stage_currencies(snapshots: DataFrame) -> DataFrame:
    return map_currency_entries(explode_currency_snapshots(snapshots)).select(
        "fetched_at", "position", "currency_id", "currency_rk", "currency_name", "rate_text",
        "currency_rub_rate",
    )


# --- area tree ---------------------------------------------------------------------------

def _children(c: Column) -> Column:
    return F.filter(F.coalesce(c, F.array()), lambda x: x.isNotNull())


def flatten_area_tree(tree: DataFrame, max_depth: int = AREA_MAX_DEPTH) -> DataFrame:
    """One row per node of depth 1..max_depth (roots are depth 1), with its visit
    number in pre-order: roots by ascending id, each node before its children,
    children in array order.  Deeper nodes are skipped and not counted.  Trees of several
    fetches (`fetched_at`, `response_id`) are visited one after the other.

    The order inside a root is computed from array sizes alone, so a root's nodes
    are numbered without any shuffle; only the per-root sizes (one row per root of
    the area dictionary) are summed in id order to offset each root.
    """
    if max_depth not in (1, 2, 3):
        raise ValueError("the area tree is stored three levels deep at most")
    l2 = _children(F.col("areas"))
    sizes = F.transform(l2, lambda n: F.lit(1) + (F.size(_children(n["areas"])) if max_depth >= 3 else F.lit(0)))
    fetch = [c for c in ("fetched_at", "response_id") if c in tree.columns]
    roots = tree.select(
        *fetch,
        F.col("id").alias("root_id"),
        "id",
        "parent_id",
        "name",
        l2.alias("l2"),
        sizes.alias("sizes"),
    ).withColumn(
        "root_size",
        F.lit(1) + (F.aggregate("sizes", F.lit(0), lambda a, x: a + x) if max_depth >= 2 else F.lit(0)),
    )
    order = Window.orderBy(*fetch, F.col("root_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    roots = roots.withColumn("offset", F.coalesce(F.sum("root_size").over(order), F.lit(0)))

    parts = [
        roots.select(
            F.col("offset").alias("visit"), F.lit(1).alias("depth"), "id", "parent_id", "name"
        )
    ]
    if max_depth >= 2:
        lvl2 = roots.select(
            "offset", "sizes", F.posexplode("l2").alias("i", "node")
        ).withColumn(
            "idx",
            F.lit(1) + F.aggregate(F.slice("sizes", 1, F.col("i")), F.lit(0), lambda a, x: a + x),
        )
        parts.append(
            lvl2.select(
                (F.col("offset") + F.col("idx")).alias("visit"),
                F.lit(2).alias("depth"),
                F.col("node.id").alias("id"),
                F.col("node.parent_id").alias("parent_id"),
                F.col("node.name").alias("name"),
            )
        )
        if max_depth >= 3:
            lvl3 = lvl2.select(
                "offset", "idx", F.posexplode(_children(F.col("node.areas"))).alias("j", "node3")
            )
            parts.append(
                lvl3.select(
                    (F.col("offset") + F.col("idx") + F.lit(1) + F.col("j")).alias("visit"),
                    F.lit(3).alias("depth"),
                    F.col("node3.id").alias("id"),
                    F.col("node3.parent_id").alias("parent_id"),
                    F.col("node3.name").alias("name"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("visit").cast("int").alias("visit"), "depth", "id", "parent_id", "name")


def map_area_nodes(nodes: DataFrame, compat: bool) -> DataFrame:
    """Flattened nodes as location columns (stamps added by the load)."""
    parent = _none_text(F.col("parent_id"), compat)
    return nodes.select(
        "visit",
        F.concat(F.lit("LVL"), F.col("depth").cast("string")).alias("location_lvl"),
        F.col("id").alias("location_id"),
        surrogate_key("id").alias("location_rk"),
        _none_text(F.col("name"), compat).alias("location_name"),
        parent.alias("parent_location_id"),
        surrogate_key(parent).alias("parent_location_rk"),
    )
