"""Key, reference and length rules of the stored warehouse, for storage that doesn't enforce them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from jobmart.operators import integrity
from jobmart.schemas import VACANCY, VACANCY_COLUMNS
from jobmart.sources import TableSource
from jobmart.storage import TableStore, aligned

_VACANCY = {
    "primary_key": ["vacancy_rk", "valid_from_dttm"],
    "foreign_key": {"employer_rk": "employer", "currency_rk": "currency", "location_rk": "location"},
    "length": {"source": 50, "vacancy_id": 30, "vacancy_name": 100, "vacancy_url": 200},
}
#: Per table: the key, the tables that its references point to, and the longest texts allowed.
RULES = {
    "location": {
        "primary_key": ["location_rk"],
        "foreign_key": {},
        "length": {"source": 50, "location_lvl": 5, "location_id": 30, "parent_location_id": 30, "location_name": 100},
    },
    "currency": {
        "primary_key": ["currency_rk"],
        "foreign_key": {},
        "length": {"source": 50, "currency_id": 30, "currency_name": 50},
    },
    "employer": {
        "primary_key": ["employer_rk"],
        "foreign_key": {"location_rk": "location"},
        "length": {"source": 50, "employer_id": 30, "employer_name": 100, "employer_url": 150},
    },
    "vacancy": _VACANCY,
    "vacancy_backup": _VACANCY,
}


def _facts(table: str, rows: DataFrame) -> DataFrame:
    """What each row says about the rules: its key, the keys that it refers to, and texts too long."""
    rules = RULES[table]

    def fact(kind: str, column: str, target: str | None, key: Column) -> Column:
        return F.struct(F.lit(target).cast("string").alias("target"), key.cast("string").alias("key"),
                        F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.lit(column).alias("column_name"))

    keys = rules["primary_key"]
    own_key = reduce(lambda a, b: F.concat(a, F.lit("|"), b), [F.col(k).cast("string") for k in keys])
    facts = [fact("primary_key", ",".join(keys), table, own_key)]
    facts += [F.when(F.col(c).isNotNull(), fact("foreign_key", c, target, F.col(c))) for c, target in rules["foreign_key"].items()]
    facts += [F.when(F.length(c) > most, fact("length", c, None, F.lit(None))) for c, most in rules["length"].items()]
    return rows.select(F.explode(F.array_compact(F.array(*facts))).alias("f")).select("f.*")


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: the table's rows and how many of them break the rule.

    Each table is read once.  Its keys and the references to them meet in one group per
    key, after counting, so a key that many rows refer to is no burden.
    """
    rule = ["table_name", "kind", "column_name"]
    facts = reduce(DataFrame.unionByName, [_facts(name, rows) for name, rows in tables.items()])
    counted = facts.groupBy("target", "key", *rule).agg(F.count("*").alias("n"))
    is_key = F.col("kind") == "primary_key"
    per_key = counted.groupBy("target", "key").agg(
        F.max(is_key & F.col("key").isNotNull()).alias("exists"), F.collect_list(F.struct(*rule, "n")).alias("rules"))
    judged = per_key.select("key", "exists", F.explode("rules").alias("r")).select("key", "exists", "r.*")
    bad = F.when(is_key, F.col("key").isNull() | (F.col("n") > 1)).when(F.col("kind") == "foreign_key", ~F.col("exists")).otherwise(True)
    found = judged.groupBy(*rule).agg(F.sum("n").alias("n"), F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("n_bad"))
    declared = [(table, kind, column) for table in tables for kind in ("primary_key", "foreign_key", "length")
                for column in ([",".join(RULES[table][kind])] if kind == "primary_key" else RULES[table][kind])]
    spark = next(iter(tables.values())).sparkSession
    every = spark.createDataFrame(declared, "table_name string, kind string, column_name string").join(found, rule, "left")
    n_rows = F.max(F.when(is_key, F.col("n"))).over(Window.partitionBy("table_name"))
    return every.select(*rule, F.coalesce(n_rows, F.lit(0)).alias("n_rows"), F.coalesce("n_bad", F.lit(0)).alias("n_bad"))


def restore_versions(backup: DataFrame, hist: DataFrame, employers: DataFrame, currencies: DataFrame,
                     locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Offers every row of a backup to the history as an insert: the rows added, and those refused.

    Values go to the column of the same name.  A refused row lists its `reasons`: `missing_key`,
    `copy` or `conflict` where its key is held already by an equal or another version, and
    `unknown_employer`, `unknown_currency` or `unknown_location`.
    """
    key = ["vacancy_rk", "valid_from_dttm"]
    rows = integrity.flag_references(aligned(backup, VACANCY), {
        "employer": ("employer_rk", integrity.available_keys(employers, "employer_rk")),
        "currency": ("currency_rk", integrity.available_keys(currencies, "currency_rk")),
        "location": ("location_rk", integrity.available_keys(locations, "location_rk")),
    }, {kind: f"_{kind}" for kind in ("employer", "currency", "location")})
    state = F.struct(*[c for c in VACANCY_COLUMNS if c not in key])
    held = aligned(hist, VACANCY).groupBy(*key).agg(F.min(state).alias("_held"))
    no_key = F.col("vacancy_rk").isNull() | F.col("valid_from_dttm").isNull()
    known = F.col("_employer") & F.col("_currency") & F.col("_location")
    # Among rows of the backup with one key, the first that breaks no other rule is added.
    same_key = Window.partitionBy(*key, F.when(no_key, F.xxhash64(state))).orderBy(~known, state)
    rows = rows.join(held, key, "left").withColumn("_first", F.first(state).over(same_key)).withColumn("_place", F.row_number().over(same_key))
    earlier = F.coalesce("_held", F.when(F.col("_place") > 1, F.col("_first")))
    judged = rows.withColumn("reasons", integrity.reasons_column([
        ("missing_key", no_key),
        ("copy", ~no_key & earlier.isNotNull() & earlier.eqNullSafe(state)),
        ("conflict", ~no_key & earlier.isNotNull() & ~earlier.eqNullSafe(state)),
        ("unknown_employer", ~F.col("_employer")), ("unknown_currency", ~F.col("_currency")), ("unknown_location", ~F.col("_location")),
    ])).select(*VACANCY_COLUMNS, "reasons")
    return integrity.accepted(judged), integrity.rejected(judged)


def warehouse_constraint_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSource(spark, tables_dir)
    stored = {"location": "location_dim", "currency": "currency_dim", "employer": "employer_dim",
              "vacancy": "vacancy_hist", "vacancy_backup": "vacancy_hist_prev"}
    return constraint_audit({name: t(table) for name, table in stored.items()})


def vacancy_history_restore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history after bringing back the versions that only the backup holds."""
    t = TableSource(spark, tables_dir)
    hist = t("vacancy_hist")
    added, refused = restore_versions(t("vacancy_hist_prev"), hist, t("employer_dim"), t("currency_dim"), t("location_dim"))
    store = TableStore.for_job(spark, "vacancy_history_restore")
    store.write(refused, "refused")
    return store.write(hist.select(*VACANCY_COLUMNS).unionByName(added), "vacancy")
