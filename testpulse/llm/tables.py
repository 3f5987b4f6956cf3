"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from testpulse.session import checkpoint_folder


def shared_path(spark, name: str) -> str:
    """A new path under the session's checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder for intermediate tables, removed at the end of the block."""
    folder = shared_path(spark, "scratch")
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written once as Parquet, into ``folder`` or beside the checkpoints, and read back.

    It cuts the lineage and fixes values that another attempt of a task could draw anew.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex}" if folder else shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
