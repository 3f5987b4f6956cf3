"""The nightly job: register new tests, then store the day's reliability reports of every suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testpulse.config import ReportParams
from testpulse.functions.columns import BUCKETS
from testpulse.plans import registry_sync, reports
from testpulse.sources import registry_store
from testpulse.sources.folders import VersionedTable
from testpulse.sources.tables import TableSource

REPORTS = ("run_reliability", "probe_reliability", "unsound_tests", "failing_tests")


def daily_reports(tables: TableSource, registry: DataFrame, p: ReportParams) -> dict[str, DataFrame]:
    """The four reports of all registered suites, by name."""
    runs = tables.test_runs()
    return dict(zip(REPORTS, (
        reports.run_reliability_by_suite(runs, registry, p.start, p.end, None, p.config),
        reports.probe_reliability_by_suite(tables.probe_results(), registry, p.start, p.end, None, p.config),
        reports.unsound_tests_by_suite(runs, registry, p.days, p.as_of, None, p.config),
        reports.failing_tests_by_suite(runs, registry, p.days, p.as_of, None, p.config),
    )))


def stored_report(spark: SparkSession, reports_path: str, name: str, like: DataFrame) -> VersionedTable:
    """The table that keeps report ``name`` of all days; ``like`` has its columns."""
    return VersionedTable(spark, f"{reports_path.rstrip('/')}/{name}", "day", like.withColumn("day", F.lit("")).schema)


def nightly_reports(spark: SparkSession, tables: TableSource, registry_path: str, reports_path: str, p: ReportParams) -> DataFrame:
    """Sync the registry of every suite, store the reports of ``p.as_of`` and count their rows.

    Returns ``(suite, report, tests, weak_tests)`` for every registered suite and report, empty ones
    included; ``weak_tests`` are those in the lowest reliability bucket, NULL for failing tests, which
    have none. Reports lie under ``reports_path/<report>/day=<day>`` by suite. A day's report is
    replaced in one step and other days stay as they are, so the job can stop anywhere and be run again.
    """
    registry_sync.sync_registry(spark, tables.tracker(), tables.test_cases(), registry_path, p.as_of, p.now, None, config=p.config)
    registry = registry_store.read_registry(spark, registry_path)
    day = p.as_of.isoformat()
    counts = None
    for name, report in daily_reports(tables, registry, p).items():
        stored_report(spark, reports_path, name, report).publish(report.withColumn("day", F.lit(day)), values=(day,), within=("suite",))
        rows = stored_report(spark, reports_path, name, report).rows([f"day={day}"])
        weak = F.count_if(F.col("reliability_bucket") == BUCKETS[-1]) if "reliability_bucket" in rows.columns else F.lit(None)
        found = rows.groupBy("suite").agg(F.count(F.lit(1)).alias("tests"), weak.cast("bigint").alias("weak_tests")).withColumn("report", F.lit(name))
        counts = found if counts is None else counts.unionByName(found)
    wanted = registry.select("suite").distinct().withColumn("report", F.explode(F.array(*map(F.lit, REPORTS))))
    none = F.when(F.col("report") != "failing_tests", F.lit(0).cast("bigint"))
    return wanted.join(counts, ["suite", "report"], "left").select(
        "suite", "report", F.coalesce("tests", F.lit(0).cast("bigint")).alias("tests"), F.coalesce("weak_tests", none).alias("weak_tests"))
