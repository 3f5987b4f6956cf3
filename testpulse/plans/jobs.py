"""Scheduled jobs: each reads the tables under one folder and runs one report.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; parameters come from
:class:`ReportParams`, whose defaults can be overridden with ``spark.testpulse.*`` settings.
Tables are read with their declared schemas from ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from testpulse.config import ReportParams
from testpulse.plans import catalog, error_families, failures, forecast, history, insights, outages, quarantine, registry_sync, reports, risk, story_repairs
from testpulse.sources import loaders
from testpulse.sources.tables import TableSource
from testpulse.streaming import counts, upsert
from testpulse.streaming.tables import work_folder


def _setup(spark: SparkSession, tables_dir: str) -> tuple[TableSource, ReportParams]:
    params = ReportParams.from_spark_conf(spark)
    params = dataclasses.replace(params, suite=params.config.resolve_suite(params.suite))
    return TableSource(spark, tables_dir), params


# ----------------------------------------------------------------- catalogue


def story_epics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(story_id, epic_name)``: each story linked from an epic, with its name."""
    t, p = _setup(spark, tables_dir)
    tr = t.tracker()
    return catalog.story_epics(tr.links, tr.fields, p.config)


def suite_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every story under a suite epic, all suites at once, with project, status, labels and test URI."""
    t, p = _setup(spark, tables_dir)
    return catalog.suite_members(t.tracker(), None, p.config).drop("labels")


def active_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues counted as active tests: ``issue_id, issue_key, labels_text``."""
    t, p = _setup(spark, tables_dir)
    return catalog.active_issues(t.table("issues"), p.config)


def issue_test_uris_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test URI attribute as a column, one row per stored field value."""
    t, p = _setup(spark, tables_dir)
    return catalog.issue_test_uris(t.table("issue_fields"), p.config)


def current_test_cases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URI, every distinct version recorded on its newest day within the horizon."""
    t, p = _setup(spark, tables_dir)
    return catalog.current_test_cases(t.test_cases(), p.as_of, p.config.catalog_horizon_days)


def latest_case_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URI, the change-log rows carrying its greatest ``updated_on`` within the horizon."""
    t, p = _setup(spark, tables_dir)
    return catalog.latest_case_versions(t.test_cases(), p.as_of, p.config.active_catalog_horizon_days)


def discover_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(uuid, uri)`` of the suite's stories that resolve to current versions."""
    t, p = _setup(spark, tables_dir)
    return catalog.discover_tests(t.tracker(), t.test_cases(), p.suite, p.as_of, p.config)


def discover_active_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stricter discovery: active stories matched exactly to their newest versions by update."""
    t, p = _setup(spark, tables_dir)
    return catalog.discover_active_tests(t.tracker(), t.test_cases(), p.suite, p.as_of, p.config)


def unresolved_stories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suite stories whose test URI matches no current version, even ignoring case."""
    t, p = _setup(spark, tables_dir)
    return catalog.unresolved_stories(t.tracker(), t.test_cases(), p.suite, p.as_of, p.config)


# ----------------------------------------------------------------- CI reports


def run_reliability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered test version of ``suite``: CI pass counts, rate and bucket, worst first."""
    t, p = _setup(spark, tables_dir)
    return reports.run_reliability(t.test_runs(), t.registry(), p.suite, p.start, p.end, p.config)


def run_reliability_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket summary of the CI reliability report: four rows, best first."""
    return reports.run_reliability_buckets(run_reliability_job(spark, tables_dir))


def run_report_display_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CI reliability report with its display columns: short name, severity, analytics link."""
    _, p = _setup(spark, tables_dir)
    return reports.run_report_display(run_reliability_job(spark, tables_dir), p.config)


def all_suites_run_reliability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CI reliability of every registered suite in one pass, one row per suite and version."""
    t, p = _setup(spark, tables_dir)
    return reports.run_reliability_by_suite(t.test_runs(), t.registry(), p.start, p.end, None, p.config)


def unsound_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered versions of ``suite`` with unsound runs in the last ``days`` days (inclusive)."""
    t, p = _setup(spark, tables_dir)
    return reports.unsound_tests(t.test_runs(), t.registry(), p.suite, p.days, p.as_of, p.config)


def unsound_report_display_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsound-tests report with display columns: name, stability word, band, link."""
    _, p = _setup(spark, tables_dir)
    return reports.unsound_report_display(unsound_tests_job(spark, tables_dir), p.config)


def failing_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered versions of ``suite`` that failed in the last ``days`` days (inclusive)."""
    t, p = _setup(spark, tables_dir)
    return reports.failing_tests(t.test_runs(), t.registry(), p.suite, p.days, p.as_of, p.config)


def failing_report_display_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing-tests report with display columns; the analytics link keeps the URI's case."""
    _, p = _setup(spark, tables_dir)
    return reports.failing_report_display(failing_tests_job(spark, tables_dir), p.config)


def failing_test_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered failing version of ``suite`` and step name: how often the step failed."""
    t, p = _setup(spark, tables_dir)
    return reports.failing_test_actions(t.test_runs(), t.registry(), p.suite, p.days, p.as_of, p.config)


def current_failure_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered versions of ``suite`` still failing: failed runs since their last pass."""
    t, p = _setup(spark, tables_dir)
    return reports.current_failure_streaks(t.test_runs(), t.registry(), p.suite, p.days, p.as_of, p.config)


def longest_failure_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered version of ``suite``: longest and current runs of consecutive failures."""
    t, p = _setup(spark, tables_dir)
    return reports.longest_failure_streaks(t.test_runs(), t.registry(), p.suite, p.days, p.as_of, p.config)


def run_failed_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed step named in the scope text of every run, one row per occurrence."""
    t, _ = _setup(spark, tables_dir)
    return reports.run_failed_actions(t.test_runs())


def latest_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run rows at the time of each version's newest gated run, whatever their runner."""
    t, p = _setup(spark, tables_dir)
    return reports.latest_runs(t.test_runs(), p.config)


def runs_with_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs in ``[start, end]`` paired with their pipeline's change events in the same range."""
    t, p = _setup(spark, tables_dir)
    return reports.runs_with_changes(t.test_runs(), t.pipeline_runs(), p.start, p.end, p.config)


def change_scoped_reliability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate of active suite tests over runs whose change event is in range and not test-only."""
    t, p = _setup(spark, tables_dir)
    cases = catalog.discover_active_tests(t.tracker(), t.test_cases(), p.suite, p.as_of, p.config)
    return reports.change_scoped_reliability(t.test_runs(), t.pipeline_runs(), cases, p.start, p.end, p.config)


def currently_unsound_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suite tests whose latest gated run is flagged unsound and lies in the trailing window."""
    t, p = _setup(spark, tables_dir)
    current, members = catalog.current_unsound_inputs(t.tracker(), t.test_cases(), p.suite, p.as_of, p.config)
    return reports.currently_unsound(t.test_runs(), current, members, p.days, p.as_of, p.config)


def stability_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stability type in the run log with the two display words shown for it."""
    t, _ = _setup(spark, tables_dir)
    return reports.stability_labels(t.test_runs())


# ----------------------------------------------------------------- probe reports


def probe_reliability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered test URI of ``suite``: probe pass counts, rate, bucket, failing cities."""
    t, p = _setup(spark, tables_dir)
    return reports.probe_reliability(t.probe_results(), t.registry(), p.suite, p.start, p.end, p.config)


def probe_reliability_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket summary of the probe reliability report: four rows, best first."""
    return reports.run_reliability_buckets(probe_reliability_job(spark, tables_dir))


def probe_report_display_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe reliability report with display columns; the probe link keeps the URI's case."""
    _, p = _setup(spark, tables_dir)
    return reports.probe_report_display(probe_reliability_job(spark, tables_dir), p.config)


def probe_city_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered test URI and city with a failed probe: counts, rate and rank in the test."""
    t, p = _setup(spark, tables_dir)
    return reports.probe_city_failures(t.probe_results(), t.registry(), p.suite, p.start, p.end, p.config)


def all_suites_probe_reliability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe reliability of every registered suite in one pass, one row per suite and URI."""
    t, p = _setup(spark, tables_dir)
    return reports.probe_reliability_by_suite(t.probe_results(), t.registry(), p.start, p.end, None, p.config)


def probe_city_failure_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered test URI with probes: its failing cities as one list, most failures first."""
    t, p = _setup(spark, tables_dir)
    return reports.probe_city_failure_lists(t.probe_results(), t.registry(), p.suite, p.start, p.end, p.config)


def probe_variant_reliability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per full probe URI of active suite tests: pass rate in whole percents."""
    t, p = _setup(spark, tables_dir)
    active = catalog.active_member_uris(t.tracker(), p.suite, p.config)
    return reports.probe_variant_reliability(t.probe_results(), active, p.start, p.end, p.as_of, p.config)


def probe_daily_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe pass and total counts per arrival day, full probe URI and raw city."""
    t, p = _setup(spark, tables_dir)
    return reports.probe_daily_rollup(t.probe_results(), p.start, p.end, p.config)


def unregistered_probe_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test URIs that probes exercise but no suite has registered: volume and last day seen."""
    t, p = _setup(spark, tables_dir)
    return insights.unregistered_probe_tests(t.probe_results(), t.registry(), p.history_start, p.history_end, p.config)


def city_failure_hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: probe failures of the suite's registered tests, rate and failing tests."""
    t, p = _setup(spark, tables_dir)
    return insights.city_failure_hotspots(t.probe_results(), t.registry(), p.suite, p.start, p.end, p.config)


# ----------------------------------------------------------------- failure report


def failure_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level failures of one suite (short name, exact) from the flat failure report."""
    t, p = _setup(spark, tables_dir)
    return reports.failure_details(t.failure_report(), p.lob, p.days, p.as_of)


def failure_report_by_action_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure-report counts per suite and failed action over the trailing window."""
    t, p = _setup(spark, tables_dir)
    return insights.failure_report_by_action(t.failure_report(), p.days, p.as_of)


def top_error_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suite, the ``k`` most frequent error headlines (first line of the message)."""
    t, _ = _setup(spark, tables_dir)
    return insights.top_error_messages(t.failure_report())


# ----------------------------------------------------------------- registry


def sync_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: URIs already registered, pairs discovered and rows a sync would add."""
    t, p = _setup(spark, tables_dir)
    return registry_sync.sync_summary(t.tracker(), t.test_cases(), t.registry(), p.suite, p.as_of, p.config)


def registry_uri_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One URI per registered ``(suite, uuid)``, from the newest registry row."""
    t, _ = _setup(spark, tables_dir)
    return registry_sync.registry_uri_map_report(t.registry())


def stale_registry_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry entries whose version id is not a current version of their URI."""
    t, p = _setup(spark, tables_dir)
    return registry_sync.stale_registry_entries(t.registry(), t.test_cases(), p.as_of, p.config)


def registry_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered URIs with more than one version id within a suite."""
    t, _ = _setup(spark, tables_dir)
    return registry_sync.registry_duplicates(t.registry())


def registry_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suite: URIs discovered, registered, missing from the registry and orphaned in it."""
    t, p = _setup(spark, tables_dir)
    return registry_sync.registry_coverage(t.tracker(), t.test_cases(), t.registry(), p.as_of, p.config)


# ----------------------------------------------------------------- cross-suite and trends


def suite_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per registered suite: CI and probe pass rates, unsound and failing test counts."""
    t, p = _setup(spark, tables_dir)
    return insights.suite_scorecard(
        t.test_runs(), t.probe_results(), t.registry(), p.start, p.end, p.days, p.as_of, p.config
    )


def daily_run_pass_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered suite and arrival day: tests, passed and total counted runs, pass rate."""
    t, p = _setup(spark, tables_dir)
    return insights.daily_run_pass_trend(t.test_runs(), t.registry(), p.history_start, p.history_end, p.config)


def ci_vs_probe_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suite test URI seen by both CI and probes: both pass rates and their difference."""
    t, p = _setup(spark, tables_dir)
    return insights.ci_vs_probe_gap(t.test_runs(), t.probe_results(), t.registry(), p.suite, p.start, p.end, p.config)


def flaky_and_failing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered versions both flagged unsound and failing in the same trailing window."""
    t, p = _setup(spark, tables_dir)
    return insights.flaky_and_failing(t.test_runs(), t.registry(), p.suite, p.days, p.as_of, p.config)


def tenancy_failure_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered suite and tenancy: counted runs, failed runs and failure rate."""
    t, p = _setup(spark, tables_dir)
    return insights.tenancy_failure_breakdown(t.test_runs(), t.registry(), p.start, p.end, p.config)


def routing_health_pass_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CI pass rate of registered tests (any suite) per service routing health level."""
    t, p = _setup(spark, tables_dir)
    return insights.routing_health_pass_rates(t.test_runs(), t.registry(), p.start, p.end, p.config)


def top_failed_actions_by_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered suite, the ``k`` test steps that failed most often in the window."""
    t, p = _setup(spark, tables_dir)
    return insights.top_failed_actions_by_suite(t.test_runs(), t.registry(), p.days, p.as_of, 10, p.config)


def test_reliability_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (Monday-based) CI pass counts and rate per registered version of a suite."""
    t, p = _setup(spark, tables_dir)
    return insights.test_reliability_history(
        t.test_runs(), t.registry(), p.suite, p.history_start, p.history_end, p.config
    )


def reliability_pct_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered suite: approximate quartiles and 95th percentile of run reliability."""
    t, p = _setup(spark, tables_dir)
    return insights.reliability_pct_quantiles(t.test_runs(), t.registry(), p.start, p.end, config=p.config)


def approx_distinct_failing_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: failing gated runs and an estimate of distinct failing versions."""
    t, p = _setup(spark, tables_dir)
    return insights.approx_distinct_failing_tests(t.test_runs(), config=p.config)


def run_data_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: rows, repeated rows, missing ids, non-final statuses, unregistered and late rows."""
    t, p = _setup(spark, tables_dir)
    return insights.run_data_quality(t.test_runs(), t.registry(), p.config)


def arrival_lag_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the event each CI run and probe result arrived, per source."""
    t, _ = _setup(spark, tables_dir)
    return insights.arrival_lag_profile(t.test_runs(), t.probe_results())


def pipeline_service_blame_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first changed service of a pipeline: counted runs, failures, pass rate, tests."""
    t, p = _setup(spark, tables_dir)
    return insights.pipeline_service_blame(t.test_runs(), t.pipeline_runs(), p.start, p.end, p.config)


def suite_flakiness_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered suite and week: versions with counted runs, how many were flagged unsound."""
    t, p = _setup(spark, tables_dir)
    return insights.suite_flakiness_trend(t.test_runs(), t.registry(), p.history_start, p.history_end, p.config)


def team_reliability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered suite and owning team: tests, CI pass counts and pass rate."""
    t, p = _setup(spark, tables_dir)
    return insights.team_reliability(t.test_runs(), t.registry(), t.tracker(), p.start, p.end, config=p.config)


def unsound_step_hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered suite, the ``k`` failed steps most often seen in runs flagged unsound."""
    t, p = _setup(spark, tables_dir)
    return insights.unsound_step_hotspots(t.test_runs(), t.registry(), p.days, p.as_of, 10, p.config)


def probe_city_regressions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered suite and city: weeks whose probe failure rate rose by ``min_rise``"""
    t, p = _setup(spark, tables_dir)
    return insights.probe_city_regressions(t.probe_results(), t.registry(), p.history_start, p.history_end,
                                           config=p.config)


# ----------------------------------------------------------------- model


def unsound_risk_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every registered version for the week after the last whole week by ``as_of``."""
    t, p = _setup(spark, tables_dir)
    return risk.unsound_risk_scores(t.test_runs(), t.registry(), p.as_of, p.config)


# ----------------------------------------------------------------- loading and streaming
#
# These jobs write. Their outputs and stream checkpoints go to a new folder under the
# session's shared ``spark.checkpoint.dir`` for every run; a production deployment calls the
# underlying functions with its own table and checkpoint paths instead.


def load_test_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the nested run log into a flat table by day; returns the loaded table."""
    t, _ = _setup(spark, tables_dir)
    work = work_folder(spark, "load_test_runs")
    return loaders.load_test_runs(spark, t.path("test_runs"), f"{work}/table", f"{work}/quarantine")


def load_probe_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the nested probe log into a flat table by day; returns the loaded table."""
    t, p = _setup(spark, tables_dir)
    work = work_folder(spark, "load_probe_results")
    return loaders.load_probe_results(spark, t.path("probe_results"), f"{work}/table", f"{work}/quarantine", p.config)


def streaming_run_pass_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch the run-count table up with the run log and return its contents."""
    _, p = _setup(spark, tables_dir)
    work = work_folder(spark, "streaming_run_pass_counts")
    return counts.stream_run_pass_counts(
        spark, tables_dir, f"{work}/table", f"{work}/checkpoint", "test_runs.parquet", config=p.config
    )


def streaming_probe_city_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch the probe city-count table up with the probe log and return its contents."""
    _, p = _setup(spark, tables_dir)
    work = work_folder(spark, "streaming_probe_city_counts")
    return counts.stream_probe_city_counts(
        spark, tables_dir, f"{work}/table", f"{work}/checkpoint", "probe_results.parquet", config=p.config
    )


def streaming_failure_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch the failure-count table up with the flat failure report and return its contents."""
    work = work_folder(spark, "streaming_failure_counts")
    return counts.stream_failure_counts(spark, tables_dir, f"{work}/table", f"{work}/checkpoint", "failure_report.parquet")


def current_cases_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch the current-versions table up with the change log and return its contents."""
    work = work_folder(spark, "current_cases_upsert")
    return upsert.stream_current_cases(spark, tables_dir, f"{work}/table", f"{work}/checkpoint", "test_cases.parquet")


# ----------------------------------------------------------------- entry points with summaries


def run_reliability_with_summary(
    spark: SparkSession, tables_dir: str, suite: str, start, end, max_days: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The CI reliability report of ``suite`` over ``[start, end]`` and its bucket summary.

    Reads the run log and the registry with their declared schemas; rejects a reversed (or,
    with ``max_days``, too long) range; a suite without registered tests gives an empty
    report and four zero buckets.
    """
    t = TableSource(spark, tables_dir)
    report = reports.run_reliability(t.test_runs(), t.registry(), suite, start, end, max_days=max_days)
    return report, reports.run_reliability_buckets(report)


def probe_reliability_with_summary(
    spark: SparkSession, tables_dir: str, suite: str, start, end, max_days: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The probe reliability report of ``suite`` over ``[start, end]`` and its bucket summary."""
    t = TableSource(spark, tables_dir)
    report = reports.probe_reliability(t.probe_results(), t.registry(), suite, start, end, max_days=max_days)
    return report, reports.run_reliability_buckets(report)


# ----------------------------------------------------------------- causes and history of failures


def failing_error_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of each failing test of ``suite``, numbers aside, and whether they are new."""
    t, p = _setup(spark, tables_dir)
    return failures.failing_error_summary(t.test_runs(), t.registry(), p.suite, p.days, p.as_of, p.config)


def same_change_flakes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered tests that both passed and failed on the same change."""
    t, p = _setup(spark, tables_dir)
    return failures.same_change_flakes(t.test_runs(), t.registry(), p.config)


def tests_failing_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of registered tests that fail in the same pipelines, compared with chance."""
    t, p = _setup(spark, tables_dir)
    return failures.tests_failing_together(t.test_runs(), t.registry(), p.config)


def build_failure_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat failure report of all suites, written by day under the shared checkpoint folder."""
    t, p = _setup(spark, tables_dir)
    return failures.build_failure_report(spark, t.test_runs(), t.registry(), work_folder(spark, "failure_report"), p.config)


def error_families_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of failures with nearly the same error trace, across tests and suites."""
    t, p = _setup(spark, tables_dir)
    return error_families.error_families(t.failure_report())


def reliability_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each registered test's pass rate changed most."""
    t, p = _setup(spark, tables_dir)
    return history.reliability_shifts(t.test_runs(), t.registry(), p.config)


def reliability_by_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate of every version of each registered test, next to the version before it."""
    t, p = _setup(spark, tables_dir)
    return history.reliability_by_version(t.test_runs(), t.test_cases(), t.registry(), p.config)


def probe_city_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans in which a city failed probe after probe across several tests."""
    t, p = _setup(spark, tables_dir)
    return outages.probe_city_outages(t.probe_results(), t.registry(), config=p.config)


def run_failure_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of failure and run order of every test in each pipeline from ``forecast_from`` on."""
    t, p = _setup(spark, tables_dir)
    return forecast.run_failure_forecast(t.test_runs(), t.pipeline_runs(), p.forecast_from, p.config)


def quarantine_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flaky tests to take out of the gate first."""
    t, p = _setup(spark, tables_dir)
    return quarantine.quarantine_plan(t.test_runs(), config=p.config)


def story_uri_repairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suite stories that discovery can't find, with their last definition or the URI they probably mean."""
    t, p = _setup(spark, tables_dir)
    return story_repairs.story_uri_repairs(t.tracker(), t.test_cases(), p.as_of, p.config)


def test_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test that any source knows, with where it is known and when it last ran."""
    t, p = _setup(spark, tables_dir)
    return catalog.test_inventory(t.table("issue_fields"), t.test_cases(), t.registry(), t.test_runs(), t.probe_results(), p.config)
