"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, app: str = "jobmart", checkpoint_dir: str | None = None, **conf
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    `checkpoint_dir` names a folder that every executor can reach; jobs keep their
    intermediate tables and outputs there.  It may be left out where the cluster's
    own defaults set `spark.checkpoint.dir`.

    AQE re-plans joins and coalesces shuffle partitions at run time; timestamps
    are wall-clock (`timestamp_ntz`), so the session zone only matters for display.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if checkpoint_dir:
        defaults["spark.checkpoint.dir"] = checkpoint_dir
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, which every executor can reach."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: name a folder that the driver and all executors share, "
            "for example build_session(checkpoint_dir=...)"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under `jobmart.output.dir` when set,
    else under the checkpoint root.  Never reused, so a failed run leaves every
    earlier output intact."""
    base = spark.conf.get("jobmart.output.dir", None) or f"{checkpoint_root(spark)}/jobmart"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"
