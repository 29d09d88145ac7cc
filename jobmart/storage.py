"""Writing job outputs: each table goes to its own folder under a run folder."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from jobmart.session import run_folder

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Frees the shuffle files of each query that runs inside as soon as it ends.

    For queries that write their result: nothing reads their shuffles again, and
    otherwise the files stay on disk until the driver happens to collect garbage.
    """
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)


class TableStore:
    """Parquet tables under one root folder.

    A job writes each output once into a folder it has not used before, then
    reads it back.  Reading back cuts the lineage, so later steps start from
    stored files instead of recomputing, and a failed write never touches data
    that was written earlier.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> "TableStore":
        return cls(spark, run_folder(spark, job))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, read_back: bool = True) -> DataFrame | None:
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        with released_shuffles(self.spark):
            w.parquet(self.path(name))
        self._written.add(name)
        # Without rows, a partitioned table has no file that tells its columns.
        return self.read(name) if read_back else None

    def drop(self, name: str) -> None:
        """Removes a table that this store has written itself, once no later step reads it."""
        if name not in self._written:
            raise ValueError(f"{name} was not written by this store")
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written.remove(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def aligned(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows with a schema's columns, matched by name: those that the rows lack are NULL,
    and each is cast to the schema's type."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_aligned(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table by column name (see `aligned`)."""
    aligned(df, df.sparkSession.table(table).schema).write.insertInto(table)


class CurrentTables:
    """Says which folder each table of a warehouse is in, for all tables in one step.

    Every state is a small numbered file below `root`, and the highest number counts.  A
    file appears under its name complete or not at all, so a reader never sees some
    tables from before a load and others from after it, whatever fails in between.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/current"
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _last(self) -> int:
        folder = self._path(self.root)
        if not self._fs.exists(folder):
            return 0
        names = [f.getPath().getName() for f in self._fs.listStatus(folder)]
        return max((int(n[:-5]) for n in names if n.endswith(".json")), default=0)

    def read(self) -> dict:
        """The current state; empty before the first `replace`."""
        last = self._last()
        if not last:
            return {}
        return json.loads(self.spark.read.text(f"{self.root}/{last:012d}.json", wholetext=True).first()[0])

    def replace(self, state: dict) -> None:
        """Makes `state` current.  Fails if another writer did so at the same moment."""
        target = self._path(f"{self.root}/{self._last() + 1:012d}.json")
        unfinished = self._path(f"{self.root}/_{uuid.uuid4().hex}")
        out = self._fs.create(unfinished, False)
        out.write(bytearray(json.dumps(state, indent=1).encode()))
        out.close()
        if self._fs.exists(target) or not self._fs.rename(unfinished, target):
            raise RuntimeError(f"another load has changed the tables below {self.root}")
