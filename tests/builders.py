"""Small hand-built input tables for unit tests.

All ids, URIs, cities and log links here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from testpulse.sources import schemas


def run(
    datestr: str,
    uuid: str | None,
    status: str | None = "passed",
    runner: str | None = "gate",
    ts: datetime | None = None,
    stability: str | None = "TEST_STABILITY_TYPE_STABLE",
    pct: float | None = 100.0,
    scopes: str | None = None,
    stdout: str | None = None,
    stderr: str | None = None,
    level: int | None = 0,
    tenancy: str | None = "production",
    pipeline: str | None = None,
):
    ts = ts or datetime.fromisoformat(datestr + "T12:00:00")
    msg = (uuid, pipeline, runner, status, stability, pct, scopes, None, stdout, stderr, level, tenancy)
    return (datestr, ts, msg)


def runs_df(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TEST_RUNS)


def probe(datestr: str, test: str | None, result: str | None = "true", city: str | None = "Avalon",
          start: datetime | None = None):
    start = start or datetime.fromisoformat(datestr + "T08:00:00")
    return (datestr, (start, (test, city, result)))


def probes_df(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, schemas.PROBE_RESULTS)


def registry_df(spark: SparkSession, rows: list) -> DataFrame:
    """Rows of ``(suite, uri, uuid, last_updated)``."""
    return spark.createDataFrame(rows, schemas.REGISTRY)


def case(datestr: str, uuid: str | None, uri: str | None, updated_on: int | None = 1, asset: str | None = "asset-1"):
    return (datestr, (uuid, asset, uri, updated_on))


def cases_df(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TEST_CASES)


def pipeline_event(datestr: str, uuid: str, services: list[str] | None):
    return (datestr, ((uuid, (services,)),))


def pipelines_df(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, schemas.PIPELINE_RUNS)


def tracker_dfs(spark: SparkSession, issues: list, fields: list, links: list, projects: list):
    from testpulse.sources.tables import Tracker

    return Tracker(
        spark.createDataFrame(issues, schemas.ISSUES),
        spark.createDataFrame(fields, schemas.ISSUE_FIELDS),
        spark.createDataFrame(links, schemas.ISSUE_LINKS),
        spark.createDataFrame(projects, schemas.PROJECTS),
    )


def issue(issue_id: int, status: str = "Closed", labels: tuple[str, ...] | list[str] | None = (), project_id: int = 1):
    """An issue row; ``labels=None`` stores NULL labels, the default an empty list."""
    return (issue_id, project_id, f"T-{issue_id}", status, date(2024, 1, 1),
            None if labels is None else list(labels), "s")
