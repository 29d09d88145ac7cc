"""Parquet tables in one folder, one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobmart import schemas

# Raw payloads are read with their declared schema, never inferred, so a file
# with drifted types fails loudly instead of changing the plan silently.
DECLARED = {
    "area_tree": schemas.AREA_TREE,
    "currency_snapshots": schemas.CURRENCY_SNAPSHOTS,
    "employer_docs": schemas.EMPLOYER_DOCS,
    "vacancy_feed": schemas.VACANCY_FEED,
    "vacancy_feed_next": schemas.VACANCY_FEED,
    "api_responses": schemas.API_RESPONSES,
    "location_dim": schemas.LOCATION,
    "currency_dim": schemas.CURRENCY,
    "employer_dim": schemas.EMPLOYER,
    "vacancy_hist": schemas.VACANCY,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; known tables get their declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class TableSource:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def stored(self, name: str) -> DataFrame:
        """A stored table; one that was never written is empty, with its declared schema."""
        return self(name) if self.exists(name) else self.spark.createDataFrame([], DECLARED[name])
