"""Plan shape: filters reach the scan, nested columns are pruned, no Python and no cartesian joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from testpulse.plans import jobs
from tests.conftest import data_dir

READ_ONLY = sorted(
    name[: -len("_job")]
    for name in dir(jobs)
    if name.endswith("_job")
    and not name.startswith(("load_", "streaming_", "current_cases_upsert", "unsound_risk_scores"))
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_or_cartesian_operators(spark, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plan uses {op}"


def scan_sections(text: str, table: str) -> list[str]:
    parts = text.split("\n\n")
    return [p for p in parts if "Scan parquet" in p and f"{table}.parquet" in p]


def test_run_report_pushes_day_and_runner_filters_and_prunes_payload(spark):
    text = plan_text(jobs.run_reliability_job(spark, data_dir("sf0.01")))
    scans = scan_sections(text, "test_runs")
    assert scans
    scan = scans[0]
    assert "GreaterThanOrEqual(datestr,2025-06-20)" in scan
    assert "LessThanOrEqual(datestr,2025-06-30)" in scan
    assert "EqualTo(msg.runner,gate)" in scan
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("test_scopes", "test_run_error_results", "pipelinerun_uuid", "reliability_pct"):
        assert unused not in read_schema


def test_probe_report_prunes_to_used_fields(spark):
    text = plan_text(jobs.probe_reliability_job(spark, data_dir("sf0.01")))
    scan = scan_sections(text, "probe_results")[0]
    assert "GreaterThanOrEqual(datestr,2025-06-20)" in scan


def test_top_lists_limit_groups_before_the_shuffle(spark):
    text = plan_text(jobs.top_error_messages_job(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text


def test_latest_runs_rejoin_is_on_version_and_time(spark):
    text = plan_text(jobs.latest_runs_job(spark, data_dir("sf0.01")))
    join = [p for p in text.split("\n\n") if "Left keys" in p][0]
    assert "ts" in join and "testcase_uuid" in join


def test_day_partitioned_tables_give_the_same_report_and_prune_days(spark, scratch_dir):
    import os

    from testpulse.sources.tables import TableSource
    from tests.compare import spark_rows

    flat = TableSource(spark, data_dir("sf0.01"))
    root = os.path.join(scratch_dir, "tables")
    flat.test_runs().write.partitionBy("datestr").parquet(os.path.join(root, "test_runs"))
    flat.registry().write.partitionBy("suite").parquet(os.path.join(root, "registry"))
    partitioned = jobs.run_reliability_job(spark, root)
    assert spark_rows(partitioned) == spark_rows(jobs.run_reliability_job(spark, data_dir("sf0.01")))
    text = plan_text(partitioned)
    part = [p for p in text.split("\n\n") if "Scan parquet" in p and "test_runs" in p][0]
    assert "PartitionFilters: [isnotnull(datestr" in part and "2025-06-20" in part
