"""Session-level settings shared by the jobs.

The library never builds a session itself: callers pass one in.  Jobs that
write intermediate or output tables put them under the shared checkpoint
folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job over these tables relies on: UTC session time, adaptive
# execution (runtime join choice, partition coalescing, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and lineage cuts.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder (as in tests); a cluster session
    without it is an error, because a machine-local folder is not visible to
    every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="cardmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the shared root for one run."""
    return f"{shared_root(spark)}/cardmart/{name}-{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` once under the shared root and return it as read from there.

    This cuts the lineage, survives the loss of executors, and lets Spark plan
    what follows by the table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str | None:
    """The filesystem path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path
