"""Relations that must hold between reports, and results that must not depend on partitioning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from testpulse.plans import catalog, jobs, reports
from testpulse.sources.tables import TableSource
from tests.compare import spark_rows
from tests.conftest import data_dir

SUITE = "suite-checkout"
START, END, AS_OF = date(2025, 6, 20), date(2025, 6, 30), date(2025, 6, 30)


def test_city_failures_sum_to_failed_probes(spark):
    folder = data_dir("odd")
    cities = jobs.probe_city_failures_job(spark, folder).groupBy("test_uri").agg(F.sum("failed_count").alias("f"))
    report = jobs.probe_reliability_job(spark, folder).select(
        "test_uri", (F.col("total_count") - F.col("passed_count")).alias("f"))
    assert spark_rows(cities) == spark_rows(report.where(F.col("f") > 0))


def test_failing_actions_equal_flattened_report_lists(spark):
    folder = data_dir("odd")
    flat = jobs.failing_tests_job(spark, folder).select(
        "testcase_uuid", F.inline("failed_actions")).select("testcase_uuid", "action", F.col("count").alias("occurrences"))
    assert spark_rows(flat) == spark_rows(jobs.failing_test_actions_job(spark, folder))


def test_unresolved_stories_are_never_discovered(spark):
    folder = data_dir("sf0.01")
    unresolved = jobs.unresolved_stories_job(spark, folder).select(F.col("test_uri").alias("uri"))
    discovered = jobs.discover_tests_job(spark, folder).select("uri")
    assert unresolved.join(discovered, "uri", "inner").count() == 0


def test_sync_summary_bounds(spark):
    row = jobs.sync_summary_job(spark, data_dir("sf0.01")).collect()[0]
    assert 0 <= row.added <= row.discovered


def test_all_suites_reports_contain_each_suite_report(spark):
    folder = data_dir("sf0.01")
    one = jobs.run_reliability_job(spark, folder)
    every = jobs.all_suites_run_reliability_job(spark, folder).where(F.col("suite") == SUITE).drop("suite")
    assert spark_rows(one) == spark_rows(every)
    one = jobs.probe_reliability_job(spark, folder)
    every = jobs.all_suites_probe_reliability_job(spark, folder).where(F.col("suite") == SUITE).drop("suite")
    assert spark_rows(one) == spark_rows(every)


def test_results_do_not_depend_on_partitioning(spark):
    t = TableSource(spark, data_dir("odd"))
    runs, registry = t.test_runs(), t.registry()
    base = spark_rows(reports.failing_tests(runs, registry, SUITE, 7, AS_OF))
    for n in (1, 7, 23):
        shuffled = runs.repartition(n, F.rand(seed=n))
        assert spark_rows(reports.failing_tests(shuffled, registry, SUITE, 7, AS_OF)) == base
        assert spark_rows(reports.run_reliability(shuffled, registry, SUITE, START, END)) == spark_rows(
            reports.run_reliability(runs, registry, SUITE, START, END))


def test_discovery_ignores_tracker_case(spark):
    """Upper-casing every tracker URI changes the spelling returned, never the versions found."""
    t = TableSource(spark, data_dir("sf0.01"))
    tracker = t.tracker()
    upper = type(tracker)(
        tracker.issues,
        tracker.fields.withColumn(
            "field_value", F.when(F.col("field_name") == "Test URI", F.upper("field_value")).otherwise(F.col("field_value"))),
        tracker.links,
        tracker.projects,
    )
    a = {r.uuid for r in catalog.discover_tests(tracker, t.test_cases(), SUITE, AS_OF).collect()}
    b = {r.uuid for r in catalog.discover_tests(upper, t.test_cases(), SUITE, AS_OF).collect()}
    assert a == b


def test_current_streaks_agree_between_streak_reports(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        longest = jobs.longest_failure_streaks_job(spark, folder).where(F.col("current_streak") > 0).select(
            "testcase_uuid", F.col("current_streak").alias("streak"))
        current = jobs.current_failure_streaks_job(spark, folder).select("testcase_uuid", "streak")
        assert spark_rows(longest) == spark_rows(current)


def test_data_quality_day_bounds_select_days(spark):
    from datetime import date as d

    from testpulse.plans import insights

    t = TableSource(spark, data_dir("sf0.01"))
    whole = {r.datestr: tuple(r) for r in insights.run_data_quality(t.test_runs(), t.registry()).collect()}
    some = {r.datestr: tuple(r) for r in insights.run_data_quality(
        t.test_runs(), t.registry(), start=d(2025, 6, 1), end=d(2025, 6, 3)).collect()}
    assert set(some) == {"2025-06-01", "2025-06-02", "2025-06-03"}
    assert all(some[k] == whole[k] for k in some)


def test_entry_points_deliver_report_and_summary(spark):
    import pytest

    report, buckets = jobs.run_reliability_with_summary(spark, data_dir("sf0.01"), "checkout", START, END)
    assert sum(r["count"] for r in buckets.collect()) == report.count() > 0
    report, buckets = jobs.probe_reliability_with_summary(spark, data_dir("sf0.01"), "nosuch", START, END)
    assert report.count() == 0 and [r["count"] for r in buckets.collect()] == [0, 0, 0, 0]
    with pytest.raises(ValueError):
        jobs.run_reliability_with_summary(spark, data_dir("sf0.01"), SUITE, END, START)
