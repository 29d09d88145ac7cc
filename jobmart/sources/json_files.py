"""Saved JSON payload files read in bulk with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, StructType


def read_json_payloads(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """One row per JSON document under `path` (a top-level array gives one row per
    element).  A document that does not fit the schema becomes a row of NULLs in
    PERMISSIVE mode rather than failing the read."""
    return (
        spark.read.schema(schema)
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .json(path)
    )


def dictionary_entries(bodies: DataFrame, body_col: str, name: str, entry: StructType) -> DataFrame:
    """Entries of one named dictionary from a column of dictionary response bodies
    (an object mapping dictionary names to arrays)."""
    arr = F.from_json(F.get_json_object(F.col(body_col), f"$.{name}"), ArrayType(entry))
    return bodies.select("*", F.posexplode(arr).alias("position", "entry"))
