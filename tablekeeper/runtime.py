"""Where jobs write their outputs, and how they cut lineage.

Jobs that produce next snapshots (tables after an insert, an allocation or a delete) write them under the
session's checkpoint directory, which on a cluster is a shared folder. The directory is read from the session
(``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir`` setting). Only a local-mode session
without one gets a fresh folder of its own; on a cluster the setting is required.
Each run takes a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when a job must write but the session names no checkpoint directory."""


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, the shared folder for written tables."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; a fresh local folder serves it.
        root = tempfile.mkdtemp(prefix="tablekeeper-checkpoints-")
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir (a folder every executor can reach) before running jobs that write"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/tablekeeper/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, with a codec that takes about half the space of Spark's default on keys and amounts."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage at a durable table.

    A written table survives the loss of executors; a later action does not recompute the plan. The read
    reuses the written schema, so it runs no job to infer one.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` into the session's checkpoint directory (never a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
