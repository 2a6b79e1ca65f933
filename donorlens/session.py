"""Spark session defaults and the shared folder that jobs write state to."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "donorlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, adaptive execution).

    On a cluster, leave ``master`` unset so spark-submit decides; size
    ``spark.sql.shuffle.partitions`` to the data through ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Executors and the driver must both reach it, so on a cluster the setting is
    required.  A local session without it gets a fresh temporary folder, which
    is registered so that later calls in the same session agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share (master: {master})")
        root = tempfile.mkdtemp(prefix="donorlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark), "donorlens", job, uuid.uuid4().hex)


def job_folder(spark: SparkSession, job: str, inputs: str) -> str:
    """The lasting folder of ``job`` for the tables folder ``inputs``: its tables and
    stream checkpoints, which a later run takes up again.

    It lies under ``spark.donorlens.home``, or where that is not set under the
    shared checkpoint folder.
    """
    home = spark.conf.get("spark.donorlens.home", None) or os.path.join(checkpoint_root(spark), "donorlens", "jobs")
    return os.path.join(home, job, hashlib.sha1(inputs.rstrip("/").encode()).hexdigest()[:16])


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it
    back, cutting its lineage.  Unlike ``DataFrame.checkpoint()`` on an uncached
    frame, the plan runs once, not once to count and again to write."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "donorlens", "materialized", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def dealt_by(df: DataFrame, *keys: str, rows: int = 500_000) -> DataFrame:
    """``df`` dealt out by ``keys`` over one task for every so many ``rows``.  Joins and groups by
    the keys then need the same memory in each task however large ``df`` is."""
    return df.repartition(1 + df.count() // rows, *keys)
