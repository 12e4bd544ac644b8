"""Session helpers: a tuned SparkSession and a shared scratch location."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution
# (partition coalescing and skew-join splitting for hot clients), and
# Arrow for the few grouped pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tendero", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting points at storage every executor can reach and
    is used as it is.  When it is unset, a local session gets a fresh folder; a
    cluster gets an error, as its executors couldn't read such a folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if not current and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = current.rsplit("/", 1)[0] if current else tempfile.mkdtemp(prefix="tendero-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read the folder."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system and path object that Spark itself would use for ``path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any storage that Spark reads, is a folder."""
    files, target = _file_system(spark, path)
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this session."""
    files, target = _file_system(spark, path)
    files.delete(target, True)


def read_if_stored(spark: SparkSession, path: str, schema=None):
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Only a missing path counts as that; any other error is raised.
    """
    files, target = _file_system(spark, path)
    if not files.exists(target):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def materialise(df, name: str, partitions: list[str] | None = None):
    """Write a DataFrame once under the checkpoint root and read it back.

    Cuts the lineage like a checkpoint, computes the data a single time, and
    pins results that must not change if recomputed (sampled boundaries).
    ``partitions`` names columns to store it by.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partitions or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
