"""Spark settings the jobs are tuned for, and a session builder that applies them.

Adaptive execution is what keeps the plans right at any size: it coalesces small shuffle
partitions, splits skewed join partitions and turns a join into a broadcast only after
measuring the smaller side. The shuffle partition count is the upper bound it coalesces
from, so it is sized for the widest shuffle (whole-row grouping of a large run log: tens of
terabytes at 256 MB per partition); the usual shuffles of partial aggregates coalesce to a
handful of partitions. File splits of 256 MB keep scan tasks few but within executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "testpulse", settings: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`CLUSTER_SETTINGS`, overridden by ``settings``.

    The master, executors and ``spark.checkpoint.dir`` come from the launcher (``spark-submit``);
    jobs that write need the checkpoint folder to be shared by the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder for reliable checkpoints and job state, made active for ``checkpoint()``.

    It is the session's ``spark.checkpoint.dir`` (a folder the whole cluster shares). A local
    session without one gets a new temporary folder; on a cluster a missing setting is an error,
    since a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        folder = tempfile.mkdtemp(prefix="testpulse-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")
