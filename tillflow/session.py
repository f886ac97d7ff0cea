"""Session settings and the shared work folder.

Jobs interpret event times as UTC, so ``configure_session`` pins the session
time zone. Streaming sinks, checkpoints and partial results go under the
folder the cluster names in ``spark.checkpoint.dir``; a local session without
one (tests, a laptop) gets a private temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every event-time rule assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without it gets its own temporary folder; on a cluster a missing setting is
    an error, since a machine-local folder would not survive losing executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tillflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Cuts the lineage for multi-pass jobs: later passes read the written
    table, and a lost executor never forces recomputation upstream of it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
