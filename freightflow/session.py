"""Session helpers: where a job may put its intermediate files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that hand data over through files (round trips, stream sinks and
    their progress logs) write below this folder, which on a cluster must be
    storage every executor can reach.  It is read from the session; it is an
    error for it to be unset.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running this job"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder path below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/freightflow/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the shared folder if it has none yet."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local context (Spark Connect) checkpoint into
        # the folder named by spark.checkpoint.dir on the server side.
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small frames derived from large inputs that a job reads several
    times (a scaler fit and a transform, k-means iterations, size checks):
    the large input is scanned once, and a lost executor re-reads the
    checkpoint files instead of recomputing from the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
