"""Saved HTTP responses of the job-board API, decoded with Spark's VARIANT type.

A body is parsed once into a VARIANT and every later step reads fields from it,
all inside the JVM.  The parser accepts a valid JSON prefix followed by junk,
so the body is parsed inside a two-element array ending in a sentinel string:
only a body that is exactly one complete JSON value yields that array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from jobmart import schemas

# Closing element appended to every body before parsing (see the module docstring).
_SENTINEL = "\u0000end-of-body\u0000"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# A salary bound given as a valid JSON number.  A quote inside a string is escaped, so the
# key can't be part of one.
_BOUND = r'(?<!\\)"(from|to)"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'

REASONS = ("status", "empty", "malformed", "shape")


def _get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def _kind(v: Column) -> Column:
    """The VARIANT's type name (OBJECT<...>, ARRAY<...>, STRING, BIGINT, ...)."""
    return F.schema_of_variant(v)


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add `value` (the body as a VARIANT, NULL unless it is one complete JSON value).
    Of an object key that is repeated the last value counts, and salary bounds given as
    numbers become strings, digits as written.

    The parsed body comes out of an `explode` of one element: filters on it stay above
    that, so each body is parsed once however many conditions read it."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.regexp_replace("body", _BOUND, '"$1":"$2"')
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"' + _SENTINEL.replace("\u0000", "\\u0000") + '"]')))
    return responses.select("*", F.explode(F.array(wrapped)).alias("_w")).withColumn(
        "value",
        F.when(
            (F.size(_get(F.col("_w"), "$", "array<variant>")) == 2)
            & (_get(F.col("_w"), "$[1]", "string") == F.lit(_SENTINEL)),
            _get(F.col("_w"), "$[0]"),
        ),
    ).drop("_w")


def _shape_items(endpoint: Column, v: Column) -> Column:
    """Item count when the value has its endpoint's shape, else NULL."""
    return (
        F.when(endpoint == "vacancies", F.size(_get(v, "$.items", "array<variant>")))
        .when(endpoint == "areas", F.size(_get(v, "$", "array<variant>")))
        .when(endpoint == "dictionaries", F.size(_get(v, "$.currency", "array<variant>")))
        .when(endpoint.startswith("employers/") & (_kind(_get(v, "$.id")) == "STRING"), F.lit(1))
    )


def judge_responses(responses: DataFrame) -> DataFrame:
    """Every response with `ok`, the first failing `reason` and `n_items`, plus `value`."""
    parsed = parse_bodies(responses)
    blank = F.col("body").isNull() | (F.regexp_replace(F.col("body"), r"^\s+|\s+$", "") == "")
    items = _shape_items(F.col("endpoint"), F.col("value"))
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(blank, F.lit("empty"))
        .when(F.col("value").isNull(), F.lit("malformed"))
        .when(items.isNull(), F.lit("shape"))
    )
    return parsed.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull()).withColumn(
        "n_items", F.when(F.col("ok"), items).cast("int")
    )


def decoded(responses: DataFrame, endpoint_prefix: str | None = None, endpoint: str | None = None) -> DataFrame:
    """Usable responses of one endpoint (exact name, or a prefix)."""
    wanted = responses.where(F.col("status") == 200)
    if endpoint is not None:
        wanted = wanted.where(F.col("endpoint") == endpoint)
    if endpoint_prefix is not None:
        wanted = wanted.where(F.col("endpoint").startswith(endpoint_prefix))
    return judge_responses(wanted).where(F.col("ok"))


def _text(v: Column, path: str) -> Column:
    """A field as text: strings as they are, numbers and booleans as written."""
    return _get(v, path, "string")


def _whole(v: Column, path: str, type_: str) -> Column:
    """A field that holds a whole number, else NULL."""
    field = _get(v, path)
    number = F.when(_kind(field).rlike(_NUMERIC), _get(field, "$", "double"))
    return F.when(number == F.floor(number), _get(field, "$", type_))


def vacancy_pages(responses: DataFrame) -> DataFrame:
    """One row per response to a vacancy search, with what a usable one says of itself:
    `page`, `pages`, `found`, and the ids of its items."""
    judged = judge_responses(responses.where(F.col("endpoint") == "vacancies"))
    value = F.when(F.col("ok"), F.col("value"))
    ids = F.transform(_get(value, "$.items", "array<variant>"), lambda item: _text(item, "$.id"))
    return judged.select(
        "response_id", "fetched_at", "params", "ok", _whole(value, "$.page", "int").alias("page"),
        _whole(value, "$.pages", "int").alias("pages"), _whole(value, "$.found", "bigint").alias("found"), ids.alias("ids"),
    )


def vacancy_items(responses: DataFrame) -> DataFrame:
    """One row per item of every usable vacancy page, with page and 0-based position."""
    pages = decoded(responses, endpoint="vacancies").select(
        "response_id", "fetched_at", "params", _get(F.col("value"), "$.page", "int").alias("page"),
        F.posexplode(_get(F.col("value"), "$.items", "array<variant>")).alias("position", "item"),
    )
    it = F.col("item")
    gross = _get(it, "$.salary.gross")
    return pages.select(
        "response_id",
        "fetched_at",
        "params",
        "page",
        F.col("position").cast("int").alias("position"),
        _text(it, "$.id").alias("id"),
        _text(it, "$.name").alias("name"),
        _text(it, "$.alternate_url").alias("alternate_url"),
        _text(it, "$.salary.from").alias("salary_from"),
        _text(it, "$.salary.to").alias("salary_to"),
        _text(it, "$.salary.currency").alias("salary_currency"),
        F.when(_kind(gross) == "BOOLEAN", _get(gross, "$", "boolean")).alias("salary_gross"),
        _text(it, "$.employer.id").alias("employer_id"),
        _text(it, "$.area.id").alias("area_id"),
    )


def area_nodes(responses: DataFrame, max_depth: int = 3) -> DataFrame:
    """One row per node of depth 1..max_depth of every usable area-tree response."""
    roots = decoded(responses, endpoint="areas").select(
        "response_id", F.explode(_get(F.col("value"), "$", "array<variant>")).alias("n")
    )
    level = roots.select("response_id", F.lit(1).alias("depth"), "n")
    parts = [level]
    for d in range(2, max_depth + 1):
        level = level.select(
            "response_id", F.lit(d).alias("depth"), F.explode(_get(F.col("n"), "$.areas", "array<variant>")).alias("n")
        )
        parts.append(level)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    n = F.col("n")
    return out.where(~F.is_variant_null(n)).select(
        "response_id",
        F.concat(F.lit("LVL"), F.col("depth").cast("string")).alias("location_lvl"),
        _text(n, "$.id").alias("location_id"),
        _text(n, "$.name").alias("location_name"),
        _text(n, "$.parent_id").alias("parent_location_id"),
    )


def currency_entries(responses: DataFrame) -> DataFrame:
    """One row per entry of the currency dictionary of every usable dictionary response."""
    d = decoded(responses, endpoint="dictionaries").select(
        "response_id", "fetched_at",
        F.posexplode(_get(F.col("value"), "$.currency", "array<variant>")).alias("position", "e"),
    )
    rate = _get(F.col("e"), "$.rate")
    return d.select(
        "response_id",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        _text(F.col("e"), "$.code").alias("code"),
        _text(F.col("e"), "$.name").alias("name"),
        F.when(_kind(rate).rlike(_NUMERIC), _get(rate, "$", "double")).alias("rate"),
        F.when(_kind(rate).rlike(_NUMERIC), _get(rate, "$", "string")).alias("rate_text"),
    )


def employer_documents(responses: DataFrame) -> DataFrame:
    """One row per usable employer document."""
    d = decoded(responses, endpoint_prefix="employers/")
    v = F.col("value")
    return d.select(
        "response_id",
        "fetched_at",
        _text(v, "$.id").alias("id"),
        _text(v, "$.name").alias("name"),
        _text(v, "$.site_url").alias("site_url"),
        _text(v, "$.area.id").alias("area_id"),
    )


# --- typed feeds, as the warehouse loads expect them -----------------------------------------


def as_area_tree(responses: DataFrame) -> DataFrame:
    """The roots of every usable area tree, in the `area_tree` table's shape, with the
    response they come from: later trees overwrite earlier ones, area by area."""
    trees = decoded(responses, endpoint="areas")
    roots = trees.select("fetched_at", "response_id", F.explode(_get(F.col("value"), "$", f"array<{schemas.AREA_TREE.simpleString()}>")).alias("r"))
    return roots.select("fetched_at", "response_id", "r.*")


def as_currency_snapshots(responses: DataFrame) -> DataFrame:
    """Every usable dictionary response as a `currency_snapshots` row (rate as text)."""
    e = currency_entries(responses)
    return e.groupBy("response_id", "fetched_at").agg(
        F.array_sort(F.collect_list(F.struct("position", "code", "name", "rate_text"))).alias("_e")
    ).select(
        "fetched_at",
        F.transform("_e", lambda x: F.struct(x["code"].alias("code"), x["name"].alias("name"), x["rate_text"].alias("rate"))).alias(
            "currency"
        ),
    )


def as_employer_docs(responses: DataFrame) -> DataFrame:
    d = employer_documents(responses)
    return d.select("fetched_at", "id", "name", "site_url", F.struct(F.col("area_id").alias("id")).alias("area"))


def as_vacancy_feed(responses: DataFrame) -> DataFrame:
    """Usable vacancy pages as `vacancy_feed` rows.  An extract is one day's fetches:
    load_ts is when the day's last page was fetched, so that employers and currencies
    fetched before it count as known, and search_text the request's text with the
    OR syntax turned back into a comma list."""
    items = vacancy_items(responses).withColumn("_day", F.to_date("fetched_at"))
    items = items.join(items.groupBy("_day").agg(F.max("fetched_at").alias("load_ts")), "_day")
    text = F.regexp_extract(F.col("params"), r"(?:^|&)text=([^&]*)", 1)
    return items.select(
        "load_ts",
        F.replace(text, F.lit(" OR "), F.lit(", ")).alias("search_text"),
        "page",
        "position",
        "id",
        "name",
        "alternate_url",
        F.when(
            F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull() | F.col("salary_currency").isNotNull()
            | F.col("salary_gross").isNotNull(),
            F.struct(
                F.col("salary_from").alias("from"), F.col("salary_to").alias("to"),
                F.col("salary_currency").alias("currency"), F.col("salary_gross").alias("gross"),
            ),
        ).alias("salary"),
        F.struct(F.col("employer_id").alias("id"), F.lit(None).cast("string").alias("name")).alias("employer"),
        F.struct(F.col("area_id").alias("id"), F.lit(None).cast("string").alias("name")).alias("area"),
        F.lit(None).cast("timestamp_ntz").alias("published_at"),
        F.struct(F.lit(None).cast("string").alias("requirement"), F.lit(None).cast("string").alias("responsibility")).alias("snippet"),
        F.col("fetched_at").alias("ingested_at"),
    )
