"""Shared pieces of the streaming jobs: file sources, checkpoints and per-batch outputs.

Every sink writes a micro-batch's output to a folder named after the batch id,
replacing whatever a previous attempt of the same batch left there.  A batch
that is replayed after a failure therefore rewrites the same folder with the
same rows, and the checkpoint records which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def exact_glob(path: str) -> str:
    """A glob that matches exactly `path`, file or folder.  The file source needs a
    pattern; a bracketed last character makes one without widening the match."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None,
                order_by_arrival: bool = True) -> DataFrame:
    """Parquet files under `path` (subfolders included) as a stream with a declared
    schema, oldest files first."""
    r = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if order_by_arrival:
        r = r.option("latestFirst", "false")
    return r.parquet(exact_glob(path))


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one batch's rows for one output, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source
    options give, then stop; a later run resumes from the checkpoint."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
