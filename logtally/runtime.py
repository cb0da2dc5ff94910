"""Session-level helpers: where jobs put the folders and tables they create.

Jobs that write output (Parquet folders, JSON folders, quarantine lists,
catalog tables, streaming checkpoints) need a location every executor can
reach.  The cluster names such a shared folder in ``spark.checkpoint.dir``;
every job run gets its own fresh sub-folder there so reruns and concurrent
runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session, falling back to the
    directory set through ``SparkContext.setCheckpointDir``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends a random sub-folder; its parent is the setting.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/logtally/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create an empty catalog database whose tables live under the shared folder."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = fresh_dir(spark, f"db-{label}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
