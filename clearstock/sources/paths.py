"""Where jobs keep the data they write themselves.

Stored tables, snapshots and stream state go under the shared folder the
cluster names in ``spark.checkpoint.dir``; a machine-local folder would be lost
with its executor. The setting is read from the session and never invented.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        # A folder set on the running context with setCheckpointDir serves the same purpose.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: point it at a folder every executor can "
            "reach, or pass explicit paths"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "rdd"))


def source_key(path: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(path).encode("utf-8")).hexdigest()[:16]


def shared_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), "clearstock", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the shared root."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def _files(spark: SparkSession, root: str):
    """Spark's own access to the file system of ``root``, with its path classes."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    return hadoop, hadoop.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """The folders directly inside ``root``, by name; none if it does not exist."""
    hadoop, files = _files(spark, root)
    path = hadoop.Path(root)
    if not files.exists(path):
        return []
    return sorted(status.getPath().toString() for status in files.listStatus(path) if status.isDirectory())


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders inside ``root`` that Spark finished writing, oldest first.

    Spark leaves an empty ``_SUCCESS`` file in a folder once a write is complete.
    """
    hadoop, files = _files(spark, root)
    return [f for f in subfolders(spark, root) if files.exists(hadoop.Path(f, "_SUCCESS"))]


def next_folder(spark: SparkSession, root: str) -> str:
    """A new folder inside ``root`` whose name sorts behind all that are there, finished or not."""
    names = [f.rsplit("/", 1)[-1] for f in subfolders(spark, root)]
    number = max((int(name.split("-")[0]) for name in names), default=0) + 1
    return f"{root.rstrip('/')}/{number:010d}-{uuid.uuid4().hex[:8]}"
