"""Row validation: type, length, key and reference rules, with every failing reason.

A load splits its input into accepted rows and a quarantine of rejected rows with
their reasons; accepted plus rejected is always the whole input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from jobmart.config import (
    CURRENCY_NAME_MAX,
    EMPLOYER_NAME_MAX,
    EMPLOYER_URL_MAX,
    LOCATION_NAME_MAX,
    VACANCY_NAME_MAX,
    VACANCY_URL_MAX,
)
from jobmart.functions import fits_length, is_int_text
from jobmart.operators.membership import FILTER_WORDS, may_be_held, reference_filter
from jobmart.storage import TableStore

#: So many references of a kind are sent to all tasks as they are: about 16 MB of memory.
FEW_REFERENCES = 100_000


def reasons_column(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose failure condition holds, in the order given."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def available_keys(stored: DataFrame, key: str, added: DataFrame | None = None,
                   added_at: str | None = None) -> DataFrame:
    """Keys a reference may point to, with the moment each became available.

    Stored keys are available from the start (NULL); keys added by a load are
    available from the time of their first accepted row.  One row per key.
    """
    keys = stored.select(F.col(key).alias("key"), F.lit(None).cast("timestamp_ntz").alias("since"))
    if added is not None:
        keys = keys.unionByName(
            added.select(F.col(key).alias("key"), F.col(added_at).cast("timestamp_ntz").alias("since"))
        )
    return (
        keys.where(F.col("key").isNotNull())
        .groupBy("key")
        # A NULL start wins: min_by over a flag that puts stored keys first.
        .agg(F.min_by("since", F.struct(F.col("since").isNotNull(), F.col("since"))).alias("since"))
    )


def _reference(kind: str | Column, key: str) -> Column:
    return F.concat(kind, F.lit(":"), key)


def doubtful_references(rows: DataFrame, refs: dict[str, tuple[str, DataFrame]], at: str | None = None) -> DataFrame:
    """References of `rows` that are not always valid, for several kinds at once.

    `refs` maps a kind to (reference column, keys from `available_keys`).  The
    rows' distinct references of every kind are found in one pass (partially
    combined, so a hot key costs nothing extra) and matched with the keys; what
    remains are unknown keys and, with `at`, keys that some row refers to before they
    are available (`since`).  That set is usually small.  A reference is named by kind and
    key in one column, so the checks of all kinds join the same table.
    """
    seen = (
        rows.select((F.col(at) if at else F.lit(None).cast("timestamp_ntz")).alias("_at"), F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(col).alias("key")) for kind, (col, _) in refs.items()
        ])).alias("r"))
        .select("r.*", "_at")
        .where(F.col("key").isNotNull())
        .groupBy("kind", "key")
        .agg(F.min("_at").alias("_first_use"))
    )
    keys = None
    for kind, (_, k) in refs.items():
        part = k.select(F.lit(kind).alias("kind"), "key", "since")
        keys = part if keys is None else keys.unionByName(part)
    doubtful = (
        seen.join(keys.withColumn("_known", F.lit(True)), ["kind", "key"], "left")
        .where(F.col("_known").isNull() | (F.col("since") > F.col("_first_use")))
        .select(_reference("kind", "key").alias("reference"), "since", F.col("_known").isNotNull().alias("later"))
    )
    return doubtful


def _kind_of(reference: str) -> Column:
    return F.substring_index(reference, ":", 1)


def _may_be_held(bits: Column, words: int, kind: str, ref: str) -> Column:
    return may_be_held(bits, words, _reference(F.lit(kind), ref))


def _flag_known(rows: DataFrame, doubtful: DataFrame, kind: str, ref: str, flag: str, at: str | None) -> DataFrame:
    """Add `flag`: the reference is NULL or points to a key available (by `at`).
    Only the doubtful references are joined."""
    d = doubtful.select(
        F.col("reference").alias(f"_{flag}_key"), F.col("since").alias(f"_{flag}_since"),
        F.col("later").alias(f"_{flag}_later"),
    )
    joined = rows.join(d, _reference(F.lit(kind), ref) == F.col(f"_{flag}_key"), "left")
    later = F.col(f"_{flag}_later")
    if at is not None:
        later = later & (F.col(f"_{flag}_since") <= F.col(at))
    ok = F.col(f"_{flag}_key").isNull() | later
    return joined.withColumn(flag, ok).drop(f"_{flag}_key", f"_{flag}_since", f"_{flag}_later")


def _flag_known_streaming(rows: DataFrame, keys: DataFrame, ref: str, flag: str, at: str | None) -> DataFrame:
    """The same flag for a streaming DataFrame: a stream-static left join with the
    (static) key table, each micro-batch joined as it arrives."""
    k = keys.select(F.col("key").alias(f"_{flag}_key"), F.col("since").alias(f"_{flag}_since"))
    joined = rows.join(k, F.col(ref) == F.col(f"_{flag}_key"), "left")
    ok = F.col(ref).isNull() | F.col(f"_{flag}_key").isNotNull()
    if at is not None:
        ok = F.col(ref).isNull() | (F.col(f"_{flag}_key").isNotNull() & (
            F.col(f"_{flag}_since").isNull() | (F.col(f"_{flag}_since") <= F.col(at))))
    return joined.withColumn(flag, ok).drop(f"_{flag}_key", f"_{flag}_since")


def flag_references(rows: DataFrame, refs: dict[str, tuple[str, DataFrame]], flags: dict[str, str],
                    at: str | None = None) -> DataFrame:
    """Adds a column per kind of reference, named by `flags`: it is NULL or its key is available.

    Few doubtful references of a kind are sent to the rows.  Of many, a filter of bounded
    size is sent, and only rows that it lets through are shuffled to meet them.
    """
    if rows.isStreaming:
        for kind, (col, keys) in refs.items():
            rows = _flag_known_streaming(rows, keys, col, flags[kind], at)
        return rows
    store = TableStore.for_job(rows.sparkSession, "doubtful_references")
    doubtful = store.write(doubtful_references(rows, refs, at), "references")
    counts = {r["kind"]: r["count"] for r in doubtful.groupBy(_kind_of("reference").alias("kind")).count().collect()}
    many = [kind for kind in refs if counts.get(kind, 0) > FEW_REFERENCES]
    for kind, (col, _) in refs.items():
        if kind not in many:
            few = F.broadcast(doubtful.where(_kind_of("reference") == kind))
            rows = _flag_known(rows, few, kind, col, flags[kind], at)
    if not many:
        return rows
    words = min(FILTER_WORDS, sum(counts[kind] for kind in many))
    bits = store.write(reference_filter(doubtful, words), "filter").scalar()
    maybe = reduce(Column.__or__, [_may_be_held(bits, words, kind, refs[kind][0]) for kind in many])
    judged = rows.where(maybe)
    for kind in many:
        judged = _flag_known(judged, doubtful, kind, refs[kind][0], flags[kind], at)
    return rows.where(~maybe).withColumns({flags[kind]: F.lit(True) for kind in many}).unionByName(judged)


def _always(rows: DataFrame, flag: str) -> DataFrame:
    return rows.withColumn(flag, F.lit(True))


VACANCY_REASONS = [
    "missing_id", "missing_employer", "missing_area", "bad_salary_from", "bad_salary_to",
    "name_too_long", "url_too_long", "unknown_employer", "unknown_currency", "unknown_area",
]


def check_vacancies(mapped: DataFrame, employers: DataFrame | None, currencies: DataFrame | None,
                    locations: DataFrame | None, at: str | None = None) -> DataFrame:
    """Add `reasons` (array<string>, empty when the row is valid) to mapped feed rows.

    `employers`, `currencies` and `locations` come from `available_keys`; with
    `at` naming a timestamp column, a key counts only if available by then.
    """
    refs = {
        kind: (col, keys)
        for kind, col, keys in (
            ("employer", "employer_rk", employers),
            ("currency", "currency_rk", currencies),
            ("location", "location_rk", locations),
        )
        if keys is not None
    }
    flags = {"employer": "_emp_ok", "currency": "_cur_ok", "location": "_loc_ok"}
    rows = flag_references(mapped, refs, flags, at) if refs else mapped
    for kind, flag in flags.items():
        if kind not in refs:
            rows = _always(rows, flag)
    checks = [
        ("missing_id", F.col("vacancy_id").isNull()),
        ("missing_employer", F.col("_employer_id").isNull()),
        ("missing_area", F.col("_area_id").isNull()),
        ("bad_salary_from", F.col("_sal_from_text").isNotNull() & ~is_int_text("_sal_from_text")),
        ("bad_salary_to", F.col("_sal_to_text").isNotNull() & ~is_int_text("_sal_to_text")),
        ("name_too_long", ~fits_length("vacancy_name", VACANCY_NAME_MAX)),
        ("url_too_long", ~fits_length("vacancy_url", VACANCY_URL_MAX)),
        ("unknown_employer", F.col("_employer_id").isNotNull() & ~F.col("_emp_ok")),
        ("unknown_currency", F.col("_currency").isNotNull() & ~F.col("_cur_ok")),
        ("unknown_area", F.col("_area_id").isNotNull() & ~F.col("_loc_ok")),
    ]
    return rows.withColumn("reasons", reasons_column(checks)).drop("_emp_ok", "_cur_ok", "_loc_ok")


def check_employers(mapped: DataFrame, locations: DataFrame) -> DataFrame:
    """Add `reasons` to mapped employer documents (locations from `available_keys`)."""
    rows = flag_references(mapped, {"location": ("location_rk", locations)}, {"location": "_loc_ok"}, None)
    checks = [
        ("missing_id", F.col("employer_id").isNull()),
        ("missing_area", F.col("_area_id").isNull()),
        ("unknown_area", F.col("_area_id").isNotNull() & ~F.col("_loc_ok")),
        ("name_too_long", ~fits_length("employer_name", EMPLOYER_NAME_MAX)),
        ("url_too_long", ~fits_length("employer_url", EMPLOYER_URL_MAX)),
    ]
    return rows.withColumn("reasons", reasons_column(checks)).drop("_loc_ok")


def check_currencies(mapped: DataFrame, int_digits: int = 3) -> DataFrame:
    """Add `reasons` to mapped currency entries."""
    checks = [
        ("missing_code", F.col("currency_id").isNull()),
        ("bad_rate", F.col("_rate").isNull() | (F.col("_rate") == 0)),
        ("rate_overflow", (F.col("_rate") != 0) & F.col("currency_rub_rate").isNull()),
        ("name_too_long", ~fits_length("currency_name", CURRENCY_NAME_MAX)),
    ]
    return mapped.withColumn("reasons", reasons_column(checks))


def check_locations(mapped: DataFrame) -> DataFrame:
    """Add `reasons` to mapped area nodes."""
    checks = [
        ("missing_id", F.col("location_id").isNull()),
        ("name_too_long", ~fits_length("location_name", LOCATION_NAME_MAX)),
    ]
    return mapped.withColumn("reasons", reasons_column(checks))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).drop("reasons")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0)


def check_primary_key(rows: DataFrame, keys: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Rows with `key_problem`: 'null_key' when a key column is NULL, 'repeated_key'
    for every row after the first of a key in the order of its columns, 'stored_key'
    when the key already exists in `stored`."""
    from pyspark.sql.window import Window

    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    # Rows without a full key are refused anyway and need not meet in one group.
    rn = F.row_number().over(Window.partitionBy(*keys, F.when(null_key, F.xxhash64(*rows.columns))).orderBy(*rows.columns))
    out = rows.withColumn("_rn", rn)
    if stored is not None:
        out = out.join(stored.select(*keys).distinct().withColumn("_stored", F.lit(True)), keys, "left")
    else:
        out = out.withColumn("_stored", F.lit(None).cast("boolean"))
    problem = (
        F.when(null_key, "null_key").when(F.col("_rn") > 1, "repeated_key").when(F.col("_stored"), "stored_key")
    )
    return out.withColumn("key_problem", problem).drop("_rn", "_stored")


def distinct_lower_in(df: DataFrame, column: str, names: list[str]) -> DataFrame:
    """Distinct lower-cased values of a column among those in `names`."""
    return df.where(F.col(column).isin(list(names))).select(F.lower(F.col(column)).alias(column)).distinct()
