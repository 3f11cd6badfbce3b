"""Spark session settings the jobs rely on.

All jobs interpret times in UTC and use the `try_` functions, so they work with
ANSI mode on. Adaptive query execution is switched on so that shuffle partition
counts, broadcast decisions and skewed join partitions are settled at run time
from measured sizes.
"""

from __future__ import annotations

import contextlib
import contextvars
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "paysentry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    `spark.checkpoint.dir` names it. A session without that setting gets a
    folder in its warehouse, which its executors share as well, and keeps it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder for a job's own output."""
    return os.path.join(checkpoint_dir(spark), name)


_SCRATCH = contextvars.ContextVar("paysentry_scratch", default=None)


@contextlib.contextmanager
def scratch_scope(root: str):
    """Within the block, `materialize` writes to numbered folders under `root`.

    A long-running job (one micro-batch after another) reuses the same folders:
    each write replaces the folder the previous batch wrote there, so disk use
    stays bounded. Callers own `root`; nothing outside it is touched.
    """
    token = _SCRATCH.set([root, 0])
    try:
        yield
    finally:
        _SCRATCH.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet under the shared checkpoint folder and continue from the copy.

    Used after the expensive steps of the detector (arrival ranks, context
    features, fitted forests, scores): later steps read the copy instead of
    re-running the lineage, plans stay small, the copy carries size statistics
    for adaptive execution, and a lost executor does not send the job back to
    the raw topic. The plan is computed once (an RDD checkpoint computes it a
    second time to write its files).
    """
    spark = df.sparkSession
    scope = _SCRATCH.get()
    if scope is None:
        path = os.path.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
        df.write.parquet(path)
    else:
        path = os.path.join(scope[0], str(scope[1]))
        scope[1] += 1
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
