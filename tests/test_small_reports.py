"""Reports on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from testpulse.operators.joins import runs_with_pipelines
from testpulse.plans import insights, reports
from testpulse.sources import schemas
from tests.builders import pipeline_event, pipelines_df, probe, probes_df, registry_df, run, runs_df

START, END = date(2025, 6, 20), date(2025, 6, 30)
UNSOUND = "TEST_STABILITY_TYPE_UNSOUND"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def registry(spark):
    return registry_df(spark, [("suite-a", "test://s/a", "a", None), ("suite-a", "test://s/a", "a", None), ("suite-b", "test://s/a", "a", None),
                               ("suite-a", "test://s/b", "b", None)])


@pytest.fixture(scope="module")
def runs(spark):
    pay = "FAIL\x03test://s/pay"
    return runs_df(spark, [
        run("2025-06-20", "a", pipeline="p1"), run("2025-06-20", "a", pipeline="p1"),
        run("2025-06-25", "a", "soft_fail", pipeline="p2", tenancy="test", level=2, scopes=f"{pay}\x02{pay}", stability=UNSOUND, pct=50.0),
        run("2025-06-30", "b", "execution_failed", pipeline="p3", scopes=f"FAIL\x03test://s/login\x02{pay}"), run("2025-06-30", "b", pipeline="p4"),
        run("2025-06-30", "b", "skipped", pipeline="p1"), run("2025-06-30", "a", runner="adhoc"), run("2025-07-01", "a", "soft_fail"),
        run("2025-06-30", "unregistered", "soft_fail", pipeline="p1")])


@pytest.fixture(scope="module")
def probes(spark):
    return probes_df(spark, [
        probe("2025-06-20", "test://s/a/eu", city="X"), probe("2025-06-20", "test://s/a/eu", "false", "X"), probe("2025-06-20", "test://s/a/eu", None, None),
        probe("2025-06-21", "test://s/a/us", "TRUE", ""), probe("2025-07-01", "test://s/a/us"), probe("2025-06-21", "test://s/c/eu", "false"), probe("2025-06-22", None)])


def test_runs_pair_with_changes_of_their_pipeline(spark, runs):
    events = pipelines_df(spark, [
        pipeline_event("2025-06-20", "p1", ["svc", "ci-test-only"]), pipeline_event("2025-06-21", "p1", ["other"]), pipeline_event("2025-06-25", "p2", ["ci-test-only"]),
        pipeline_event("2025-06-30", "p3", []), pipeline_event("2025-07-01", "p4", ["svc"])])
    got = rows_of(reports.runs_with_changes(runs, events, START, END).select("testcase_uuid", "status", "event_datestr", "first_service"))
    each = [("2025-06-20", "svc"), ("2025-06-21", "other")]
    assert got == sorted([*[("a", "passed", *e) for e in each] * 2, *[("b", "skipped", *e) for e in each], *[("unregistered", "soft_fail", *e) for e in each]], key=str)
    assert runs_with_pipelines(runs, events, date(2025, 6, 21), END, "ci-test-only").count() == 2


def test_probe_variants_in_whole_percents(spark, probes):
    active = spark.createDataFrame([("test://s/a",), ("test://s/a",)], "test_uri string")
    got = rows_of(reports.probe_variant_reliability(probes, active, START, date(2025, 7, 5), END))
    assert got == [("test://s/a/eu", 33.0, 1, 3, "<80%"), ("test://s/a/us", 0.0, 0, 1, "<80%")]


def test_probe_days(probes):
    assert rows_of(reports.probe_daily_rollup(probes, START, date(2025, 6, 21))) == sorted([
        ("2025-06-20", "test://s/a/eu", "X", 1, 2), ("2025-06-20", "test://s/a/eu", None, 0, 1), ("2025-06-21", "test://s/a/us", "", 0, 1),
        ("2025-06-21", "test://s/c/eu", "Avalon", 0, 1)], key=str)


def test_failure_details_of_the_last_days(spark):
    def row(day, suite, error):
        return (day, suite, "test://s/a", 7, "X", "pay", error, None, "soft_fail", None, "log://e")

    report = spark.createDataFrame([row("2025-06-23", "a", "too old"), row("2025-06-24", "a", "x\ny"), row("2025-06-30", "a", None), row("2025-06-30", "a", None),
                                    row("2025-06-30", "A", "other suite"), row("2025-07-01", "a", "too new")], schemas.FAILURE_REPORT)
    got = reports.failure_details(report, "a", 7, END)
    rest = ("test://s/a", 7, "X", "pay")
    assert rows_of(got) == sorted([("2025-06-24", *rest, "x\ny", None, "soft_fail", None, "log://e"), *[("2025-06-30", *rest, None, None, "soft_fail", None, "log://e")] * 2], key=str)
    assert [tuple(r) for r in insights.failure_report_by_action(report.where("suite = 'a'"), 7, END).select("suite", "action_failure", "failures").collect()] == [("a", "pay", 3)]


def test_scorecard_counts_each_window(runs, probes, registry):
    # The range holds three counted runs of a and two of b; the last two days hold the failure of b only.
    got = {r.suite: tuple(r)[1:] for r in insights.suite_scorecard(runs, probes, registry, START, END, 2, END).collect()}
    assert got == {"suite-a": (2, 3, 5, 60.0, 1, 25.0, 0, 1), "suite-b": (1, 2, 3, 66.67, 1, 25.0, 0, 0)}
    longer = {r.suite: (r.unsound_tests, r.failing_tests) for r in insights.suite_scorecard(runs, probes, registry, END, END, 9, END).collect()}
    assert longer == {"suite-a": (1, 2), "suite-b": (1, 1)}


def test_breakdowns_of_registered_runs(runs, registry):
    assert rows_of(insights.tenancy_failure_breakdown(runs, registry, START, END)) == [
        ("suite-a", "production", 4, 1, 25.0), ("suite-a", "test", 1, 1, 100.0), ("suite-b", "production", 2, 0, 0.0), ("suite-b", "test", 1, 1, 100.0)]
    assert rows_of(insights.routing_health_pass_rates(runs, registry, START, END).select("service_routing_health_level", "tests", "passed", "total")) == [(0, 2, 3, 4), (2, 1, 0, 1)]
    assert rows_of(insights.top_failed_actions_by_suite(runs, registry, 7, END, 1)) == [("suite-a", 1, "pay", 3, 2), ("suite-b", 1, "pay", 2, 1)]
    flaky = insights.flaky_and_failing(runs, registry, "a", 7, END).select("testcase_uuid", "avg_reliability", "failed_count")
    assert rows_of(flaky) == [("a", 50.0, 1)]
    trend = insights.daily_run_pass_trend(runs, registry, START, END).where("suite = 'suite-a'").select("datestr", "tests", "passed", "total")
    assert rows_of(trend) == [("2025-06-20", 1, 2, 2), ("2025-06-25", 1, 0, 1), ("2025-06-30", 1, 1, 2)]


def test_probe_insights(runs, probes, registry):
    assert rows_of(insights.unregistered_probe_tests(probes, registry, START, END)) == [("test://s/c", 1, 1, "2025-06-21")]
    hot = insights.city_failure_hotspots(probes, registry, "a", START, END).select("city", "failed_count", "total_count")
    assert rows_of(hot) == [("X", 1, 2), ("unknown", 2, 2)]
    gap = insights.ci_vs_probe_gap(runs, probes, registry, "a", START, END).collect()
    assert len(gap) == 1 and {66.67, 25.0} <= set(tuple(gap[0]))


def test_repeated_rows_are_counted_by_fingerprint(spark, registry):
    first = datetime(2025, 6, 1, 8)
    rows = [run("2025-06-02", "a", ts=first)] * 3 + [run("2025-06-02", "a", ts=first, stdout="x"), run("2025-06-02", "a", ts=first, stderr="x"),
                                                     run("2025-06-02", None, None), run("2025-06-02", "new", "running")]
    got = insights.run_data_quality(runs_df(spark, rows), registry).first().asDict()
    assert got == {"datestr": "2025-06-02", "rows": 7, "repeated_rows": 2, "missing_uuid": 1, "non_final_status": 2, "unregistered": 1, "late_rows": 5}
