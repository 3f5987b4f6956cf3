"""Load the raw nested logs into flat, typed tables partitioned by day.

Rows whose ``datestr`` is not a valid ``YYYY-MM-DD`` day cannot be placed in a day
partition; they go, unchanged and nested, to a quarantine folder per source. Writes use dynamic
partition overwrite, so loading a day again replaces that day only and leaves the others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType, TimestampNTZType

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.functions import columns as C
from testpulse.sources import schemas
from testpulse.sources.tables import read_probe_results, read_test_runs

FLAT_TEST_RUNS = StructType(
    [StructField("datestr", StringType()), StructField("ts", TimestampNTZType())]
    + list(schemas.TEST_RUN_MSG.fields)
    + [StructField("day", DateType())]
)

FLAT_PROBE_RESULTS = StructType(
    [
        StructField("datestr", StringType()),
        StructField("starttime", TimestampNTZType()),
        StructField("test", StringType()),
        StructField("test_uri", StringType()),
        StructField("city", StringType()),
        StructField("city_key", StringType()),
        StructField("result", StringType()),
        StructField("passed", BooleanType()),
        StructField("day", DateType()),
    ]
)


def valid_day(datestr: str = "datestr") -> Column:
    """True when the text is exactly a valid ``YYYY-MM-DD`` day."""
    return (F.length(F.col(datestr)) == 10) & C.event_day(datestr).isNotNull()


def _write_by_day(flat: DataFrame, table_path: str) -> None:
    flat.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path)


def _quarantine(raw: DataFrame, source_path: str, quarantine_path: str) -> None:
    """Each source has its own partition, which only a new load of that source replaces."""
    source = hashlib.sha256(source_path.encode()).hexdigest()
    raw.where(~F.coalesce(valid_day(), F.lit(False))).write.mode("overwrite").parquet(f"{quarantine_path}/source={source}")


def flat_test_runs(raw: DataFrame) -> DataFrame:
    """Valid-day runs with every payload field as a top-level column and the parsed day."""
    return raw.where(valid_day()).select(
        "datestr", "ts", *[F.col(f"msg.{f.name}").alias(f.name) for f in schemas.TEST_RUN_MSG.fields],
        C.event_day("datestr").alias("day"),
    )


def flat_probe_results(raw: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Valid-day probes with the parent test URI, normalised city and pass flag."""
    t = F.col("msg.traitsmap.test")
    return raw.where(valid_day()).select(
        "datestr",
        F.col("msg.starttime").alias("starttime"),
        t.alias("test"),
        C.parent_uri(t).alias("test_uri"),
        F.col("msg.traitsmap.city").alias("city"),
        C.city_or_unknown("msg.traitsmap.city").alias("city_key"),
        F.col("msg.traitsmap.result").alias("result"),
        C.is_pass("msg.traitsmap.result", config.probe_pass_value).alias("passed"),
        C.event_day("datestr").alias("day"),
    )


def load_test_runs(spark: SparkSession, source_path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load the nested run log into a flat table by day; returns the loaded table."""
    raw = read_test_runs(spark, source_path)
    _quarantine(raw, source_path, quarantine_path)
    _write_by_day(flat_test_runs(raw), table_path)
    out = spark.read.schema(FLAT_TEST_RUNS).parquet(table_path)
    return out.select("day", "datestr", "ts", *[f.name for f in schemas.TEST_RUN_MSG.fields])


def load_probe_results(
    spark: SparkSession, source_path: str, table_path: str, quarantine_path: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Load the nested probe log into a flat table by day; returns the loaded table."""
    raw = read_probe_results(spark, source_path)
    _quarantine(raw, source_path, quarantine_path)
    _write_by_day(flat_probe_results(raw, config), table_path)
    out = spark.read.schema(FLAT_PROBE_RESULTS).parquet(table_path)
    return out.select("day", "datestr", "starttime", "test", "test_uri", "city", "city_key", "result", "passed")
