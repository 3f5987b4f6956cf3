"""Readers for the input tables.

Each table lives at ``<root>/<name>.parquet`` or ``<root>/<name>``: a Parquet file or a folder
of Parquet files, possibly partitioned by ``datestr`` (logs) or ``suite`` (registry). Every
read uses the declared schema, so Catalyst prunes nested columns and pushes filters on
``datestr`` into the scan; on a folder partitioned by ``datestr`` those filters prune whole
day folders before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from testpulse.sources import schemas


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


def read_test_runs(spark: SparkSession, path: str) -> DataFrame:
    """CI run log: one row per execution, nested payload ``msg``."""
    return read_table(spark, path, "test_runs")


def read_probe_results(spark: SparkSession, path: str) -> DataFrame:
    """Black-box probe log: one row per probe execution."""
    return read_table(spark, path, "probe_results")


def read_test_cases(spark: SparkSession, path: str) -> DataFrame:
    """Test-case change log: one row per version event."""
    return read_table(spark, path, "test_cases")


def read_pipeline_runs(spark: SparkSession, path: str) -> DataFrame:
    """Pipeline change events."""
    return read_table(spark, path, "pipeline_runs")


def read_failure_report(spark: SparkSession, path: str) -> DataFrame:
    """Flat, pre-digested failure report."""
    return read_table(spark, path, "failure_report")


class Tracker:
    """The four issue-tracker tables, read together."""

    def __init__(self, issues: DataFrame, fields: DataFrame, links: DataFrame, projects: DataFrame):
        self.issues = issues
        self.fields = fields
        self.links = links
        self.projects = projects


def read_tracker(spark: SparkSession, root: str) -> "Tracker":
    """The issue tracker tables under ``root``: issues, custom fields, links and projects."""
    return TableSource(spark, root).tracker()


class TableSource:
    """All input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """``<root>/<name>.parquet`` when it exists, else the folder ``<root>/<name>``."""
        with_suffix = f"{self.root}/{name}.parquet"
        if _exists(self.spark, with_suffix):
            return with_suffix
        bare = f"{self.root}/{name}"
        return bare if _exists(self.spark, bare) else with_suffix

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def test_runs(self) -> DataFrame:
        return self.table("test_runs")

    def probe_results(self) -> DataFrame:
        return self.table("probe_results")

    def test_cases(self) -> DataFrame:
        return self.table("test_cases")

    def pipeline_runs(self) -> DataFrame:
        return self.table("pipeline_runs")

    def failure_report(self) -> DataFrame:
        return self.table("failure_report")

    def registry(self) -> DataFrame:
        return self.table("registry")

    def tracker(self) -> Tracker:
        return Tracker(
            self.table("issues"),
            self.table("issue_fields"),
            self.table("issue_links"),
            self.table("projects"),
        )
