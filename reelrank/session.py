"""Spark session helpers and the shared working folder.

Jobs that store tables (landing tables, the mart, streaming checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared by all executors; it is read from the session. Only a local session does without.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "reelrank",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed sort-merge joins are split at run time; the session time zone is UTC
    because ``rated_at`` is epoch seconds in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Reliable checkpoints are removed once nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None)
    if checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Where it is unset, a session that runs in one process gets a new temporary folder, which
    all its tasks can reach; on a cluster that is an error.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local($|\[)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="reelrank-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'warehouse', 'mart')``."""
    return posixpath.join(shared_dir(spark), "reelrank", *parts)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder, for one run of a job."""
    return work_path(spark, *parts[:-1], f"{parts[-1] if parts else 'run'}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` once to a reliable checkpoint in the shared folder and return the
    checkpointed frame (short lineage, survives executor loss). The rows are cached
    while the checkpoint is written so that they are computed only once."""
    shared_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
