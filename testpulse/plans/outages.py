"""When a whole city failed its probes, as opposed to one test failing everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.operators.aggregates import count_where
from testpulse.plans.reports import probe_rows


def probe_city_outages(
    probes: DataFrame, registry: DataFrame, least_tests: int = 3, slice_seconds: int = 3600, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Spans in which a city had failures of ``least_tests`` registered tests or more and no pass in between.

    ``recovered`` is the city's next pass, NULL if none followed. A failure at the instant of a pass
    belongs to no outage.

    A city's time line is never ordered in one task: each failure looks for the passes around it
    within its own slice of time, and those of a slice without one come from a summary with one row
    per city and slice.
    """
    uris = registry.select(F.col("uri").alias("test_uri")).distinct()
    events = probe_rows(probes, config).where(F.col("starttime").isNotNull()).groupBy(
        F.col("city_key").alias("city"), "starttime", "test_uri").agg(
        count_where(~F.col("passed")).alias("failures"), F.bool_or("passed").alias("passed"))
    events = events.join(uris, "test_uri", "left_semi").withColumn(
        "slice", F.floor(F.unix_seconds(F.col("starttime").cast("timestamp")) / slice_seconds)).withColumn(
        "pass_time", F.when(F.col("passed"), F.col("starttime")))
    by_slice = Window.partitionBy("city").orderBy("slice")
    slices = events.groupBy("city", "slice").agg(F.max("pass_time").alias("last"), F.min("pass_time").alias("first")).select(
        "city", "slice", F.max("last").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("pass_before"),
        F.min("first").over(by_slice.rowsBetween(1, Window.unboundedFollowing)).alias("pass_after"))
    within = Window.partitionBy("city", "slice").orderBy("starttime")  # rows of one instant see the same passes
    failures = events.withColumns({
        "own_before": F.max("pass_time").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
        "own_after": F.min("pass_time").over(within.rangeBetween(Window.currentRow, Window.unboundedFollowing)),
    }).where((F.col("failures") > 0) & (F.col("own_before").isNull() | (F.col("own_before") < F.col("starttime"))))
    placed = failures.join(slices, ["city", "slice"]).select(
        "city", "starttime", "test_uri", "failures", F.coalesce("own_before", "pass_before").alias("since"),
        F.coalesce("own_after", "pass_after").alias("recovered"))
    return placed.groupBy("city", "since", "recovered").agg(
        F.min("starttime").alias("started"), F.max("starttime").alias("last_failure"), F.sum("failures").alias("failures"),
        F.count_distinct("test_uri").alias("tests")).where(F.col("tests") >= least_tests).select(
        "city", "started", "last_failure", "recovered", "failures", "tests")
