"""A Spark session set up for clearstock jobs on a cluster.

The settings are the ones the plans are designed around: adaptive execution
(runtime join choice, partition coalescing and skew splitting), runtime
filters, ANSI arithmetic (overflow raises instead of turning into NULL) and
the RocksDB state store for the streaming job's movement-id state.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "clearstock",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    master: str | None = None,
    **settings: str,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` must be shared storage every executor reaches; leave it
    out when the cluster already names one in ``spark.checkpoint.dir``.
    ``shuffle_partitions`` is the starting number of shuffle partitions;
    adaptive execution coalesces small ones, so size it for the largest stage
    (input bytes / 256 MB is a good start). ``settings`` override anything else.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update({k.replace("__", "."): v for k, v in settings.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
