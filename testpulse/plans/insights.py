"""Cross-suite views, trends and data-quality profiles built on the reliability reports.

As in the reports, log rows are aggregated per test version (and day, tenancy, ...) before
the registry join; the registry then maps each version to its suites. Top-k lists use a
``row_number`` filter so that Spark limits each group before the shuffle.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.functions import columns as C
from testpulse.operators import filters as flt
from testpulse.operators.aggregates import count_where, top_k
from testpulse.operators.joins import registered_uris, registered_uuids, registry_uri_map
from testpulse.plans import reports


def _counted(runs: DataFrame, start: date, end: date, config: Config) -> DataFrame:
    flt.check_range(start, end)
    return flt.counted_runs(flt.date_range(runs, start, end), config)


def _passed(config: Config) -> F.Column:
    return F.col("msg.status") == config.passed_status


def _suite_uuids(registry: DataFrame, suite: str | None = None) -> DataFrame:
    return registered_uuids(registry, suite).withColumnRenamed("uuid", "testcase_uuid")


def suite_scorecard(
    runs: DataFrame,
    probes: DataFrame,
    registry: DataFrame,
    start: date,
    end: date,
    days: int,
    as_of: date,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """One row per registered suite: CI and probe pass rates, unsound and failing test counts.

    The run log is read once: the gated runs of the rate range and of the trailing window are
    aggregated per version in one pass (pass counts in the range; whether the version had an
    unsound counted run, or a failed run, in the window), then mapped to suites.
    """
    flt.check_range(start, end)
    flt.check_days(days)
    window_start = as_of - timedelta(days=int(days))
    in_range = flt.day_between(start, end)
    in_window = flt.day_between(window_start, as_of)
    status = F.col("msg.status")
    final = status.isin(*config.final_statuses)
    uuid = F.col("msg.testcase_uuid")
    per_uuid = (
        flt.date_range(runs, min(start, window_start), max(end, as_of))
        .where((in_range | in_window) & (F.col("msg.runner") == config.runner) & uuid.isNotNull())
        .groupBy(uuid.alias("testcase_uuid"))
        .agg(
            count_where(in_range & final & (status == config.passed_status)).alias("_passed"),
            count_where(in_range & final).alias("_total"),
            F.max(in_window & final & (F.col("msg.test_stability_type") == config.unsound_marker)).alias("_unsound"),
            F.max(in_window & status.isin(*config.failed_statuses) & (uuid != "")).alias("_failing"),
        )
    )
    ci = (
        per_uuid.join(_suite_uuids(registry), "testcase_uuid", "inner")
        .groupBy("suite")
        .agg(
            count_where(F.col("_total") > 0).alias("ci_tests"),
            F.sum("_passed").alias("ci_passed"),
            F.sum("_total").alias("ci_total"),
            count_where(F.col("_unsound")).alias("unsound_tests"),
            count_where(F.col("_failing")).alias("failing_tests"),
        )
    )
    probe = (
        reports.probe_reliability_by_suite(probes, registry, start, end, None, config)
        .groupBy("suite")
        .agg(
            F.count(F.lit(1)).alias("probe_tests"),
            F.sum("passed_count").alias("_probe_passed"),
            F.sum("total_count").alias("_probe_total"),
        )
    )
    zero = F.lit(0).cast("long")
    out = registry.select("suite").distinct().join(ci, "suite", "left").join(probe, "suite", "left")
    return out.select(
        "suite",
        F.coalesce("ci_tests", zero).alias("ci_tests"),
        F.coalesce("ci_passed", zero).alias("ci_passed"),
        F.coalesce("ci_total", zero).alias("ci_total"),
        C.percent_or_null("ci_passed", "ci_total").alias("ci_pass_rate"),
        F.coalesce("probe_tests", zero).alias("probe_tests"),
        C.percent_or_null("_probe_passed", "_probe_total").alias("probe_pass_rate"),
        F.coalesce("unsound_tests", zero).alias("unsound_tests"),
        F.coalesce("failing_tests", zero).alias("failing_tests"),
    )


def daily_run_pass_trend(
    runs: DataFrame, registry: DataFrame, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per registered suite and arrival day: tests, passed and total counted runs, pass rate."""
    per = _counted(runs, start, end, config).groupBy(
        F.col("msg.testcase_uuid").alias("testcase_uuid"), "datestr"
    ).agg(count_where(_passed(config)).alias("passed"), F.count(F.lit(1)).alias("total"))
    return (
        per.join(_suite_uuids(registry), "testcase_uuid", "inner")
        .groupBy("suite", "datestr")
        .agg(F.count(F.lit(1)).alias("tests"), F.sum("passed").alias("passed"), F.sum("total").alias("total"))
        .select("suite", "datestr", "tests", "passed", "total", C.percent("passed", "total").alias("pass_rate"))
    )


def ci_vs_probe_gap(
    runs: DataFrame,
    probes: DataFrame,
    registry: DataFrame,
    suite: str,
    start: date,
    end: date,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Per suite test URI seen by both CI and probes: both pass rates and their difference."""
    suite = config.resolve_suite(suite)
    ci = (
        reports.run_reliability(runs, registry, suite, start, end, config)
        .groupBy("test_uri")
        .agg(F.sum("passed").alias("ci_passed"), F.sum("total").alias("ci_total"))
    )
    probe = reports.probe_reliability(probes, registry, suite, start, end, config).select(
        "test_uri",
        F.col("passed_count").alias("probe_passed"),
        F.col("total_count").alias("probe_total"),
        F.col("pass_rate").alias("probe_pass_rate"),
    )
    out = ci.join(probe, "test_uri", "inner").withColumn("ci_pass_rate", C.percent("ci_passed", "ci_total"))
    return out.select(
        "test_uri",
        "ci_passed",
        "ci_total",
        "ci_pass_rate",
        "probe_passed",
        "probe_total",
        "probe_pass_rate",
        C.round2(F.col("probe_pass_rate") - F.col("ci_pass_rate")).alias("gap"),
    )


def flaky_and_failing(
    runs: DataFrame, registry: DataFrame, suite: str, days: int, as_of: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Registered versions both flagged unsound and failing in the same trailing window.

    The rules are those of the unsound-tests and failing-tests reports (mean reliability of
    the unsound counted runs and its bucket; number of failed runs and the newest failure's
    status), computed in one pass over the window's gated runs instead of two.
    """
    suite = config.resolve_suite(suite)
    window = flt.lookback(runs, days, as_of, inclusive=True).where(F.col("msg.runner") == config.runner)
    status, uuid = F.col("msg.status"), F.col("msg.testcase_uuid")
    unsound = status.isin(*config.final_statuses) & (F.col("msg.test_stability_type") == config.unsound_marker)
    failed = status.isin(*config.failed_statuses) & uuid.isNotNull() & (uuid != "")
    newest = F.struct(F.col("datestr"), F.col("ts"), F.col("msg.stdout_uri"), status.alias("status"))
    per = (
        window.where(unsound | failed)
        .groupBy(uuid.alias("testcase_uuid"))
        .agg(
            F.max(unsound).alias("_unsound"),
            F.avg(F.when(unsound, F.col("msg.reliability_pct").cast("decimal(30,12)"))).alias("_mean"),
            count_where(failed).alias("failed_count"),
            F.max(F.when(failed, newest)).alias("_newest"),
        )
        .where(F.col("_unsound") & (F.col("failed_count") > 0))
    )
    names = registry_uri_map(registry, suite).select(F.col("uuid").alias("testcase_uuid"), F.col("uri"))
    out = per.join(names, "testcase_uuid", "inner").select(
        "testcase_uuid",
        F.col("uri").alias("test_uri"),
        F.coalesce(C.round2(F.col("_mean").cast("double")), F.lit(0.0)).alias("avg_reliability"),
        "failed_count",
        F.col("_newest.status").alias("status"),
    )
    return out.withColumn("reliability_bucket", C.reliability_bucket("avg_reliability", config)).select(
        "testcase_uuid", "test_uri", "avg_reliability", "reliability_bucket", "failed_count", "status"
    )


def tenancy_failure_breakdown(
    runs: DataFrame, registry: DataFrame, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per registered suite and tenancy: counted runs, failed runs and failure rate."""
    failed = F.col("msg.status").isin(*config.failed_statuses)
    per = _counted(runs, start, end, config).groupBy(
        F.col("msg.testcase_uuid").alias("testcase_uuid"), F.col("msg.tenancy").alias("tenancy")
    ).agg(F.count(F.lit(1)).alias("total"), count_where(failed).alias("failed"))
    return (
        per.join(_suite_uuids(registry), "testcase_uuid", "inner")
        .groupBy("suite", "tenancy")
        .agg(F.sum("total").alias("total"), F.sum("failed").alias("failed"))
        .select("suite", "tenancy", "total", "failed", C.percent("failed", "total").alias("failure_rate"))
    )


def routing_health_pass_rates(
    runs: DataFrame, registry: DataFrame, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """CI pass rate of registered tests (any suite) per service routing health level."""
    per = _counted(runs, start, end, config).groupBy(
        F.col("msg.testcase_uuid").alias("testcase_uuid"),
        F.col("msg.service_routing_health_level").alias("service_routing_health_level"),
    ).agg(count_where(_passed(config)).alias("passed"), F.count(F.lit(1)).alias("total"))
    uuids = registry.select(F.col("uuid").alias("testcase_uuid"))
    return (
        per.join(uuids, "testcase_uuid", "left_semi")
        .groupBy("service_routing_health_level")
        .agg(F.count(F.lit(1)).alias("tests"), F.sum("passed").alias("passed"), F.sum("total").alias("total"))
        .select(
            "service_routing_health_level", "tests", "passed", "total", C.percent("passed", "total").alias("pass_rate")
        )
    )


def top_failed_actions_by_suite(
    runs: DataFrame, registry: DataFrame, days: int, as_of: date, k: int = 10, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per registered suite, the ``k`` test steps that failed most often in the window."""
    per = (
        reports.failing_test_actions_by_suite(runs, registry, days, as_of, None, config)
        .groupBy("suite", "action")
        .agg(F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("tests"))
    )
    ranked = top_k(per, ["suite"], [F.col("occurrences").desc(), F.col("action").asc()], k)
    return ranked.select("suite", "rank", "action", "occurrences", "tests")


def test_reliability_history(
    runs: DataFrame, registry: DataFrame, suite: str, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Weekly (Monday-based) CI pass counts and rate per registered version of a suite."""
    suite = config.resolve_suite(suite)
    per = _counted(runs, start, end, config).groupBy(
        F.col("msg.testcase_uuid").alias("testcase_uuid"), C.week_start(C.event_day("datestr")).alias("week_start")
    ).agg(count_where(_passed(config)).alias("passed"), F.count(F.lit(1)).alias("total"))
    kept = per.join(_suite_uuids(registry, suite).select("testcase_uuid"), "testcase_uuid", "left_semi")
    return kept.select(
        "testcase_uuid", "week_start", "passed", "total", C.percent("passed", "total").alias("pass_rate")
    ).withColumn("reliability_bucket", C.reliability_bucket("pass_rate", config))


def reliability_pct_quantiles(
    runs: DataFrame,
    registry: DataFrame,
    start: date,
    end: date,
    accuracy: int = 10000,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Per registered suite: approximate quartiles and 95th percentile of run reliability.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a
    suite holding most runs never gathers its values in one place; ``accuracy`` 10000 bounds
    the rank error to 0.01%.
    """
    values = (
        _counted(runs, start, end, config)
        .where(F.col("msg.reliability_pct").isNotNull())
        .select(F.col("msg.testcase_uuid").alias("testcase_uuid"), F.col("msg.reliability_pct").alias("pct"))
    )
    q = F.percentile_approx("pct", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        values.join(_suite_uuids(registry), "testcase_uuid", "inner")
        .groupBy("suite")
        .agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
        .select(
            "suite",
            "values",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("_q")[3].alias("p95"),
        )
    )


def approx_distinct_failing_tests(runs: DataFrame, rsd: float = 0.01, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per arrival day: failing gated runs and an estimate of distinct failing versions.

    HyperLogLog++ with relative standard deviation ``rsd``; its sketches merge map-side.
    """
    failing = flt.require_keys(flt.failed_runs(runs, config), ["msg.testcase_uuid"], non_empty=True)
    return failing.groupBy("datestr").agg(
        F.count(F.lit(1)).alias("failing_runs"),
        F.approx_count_distinct("msg.testcase_uuid", rsd).alias("failing_tests"),
    )


def run_data_quality(
    runs: DataFrame,
    registry: DataFrame,
    config: Config = DEFAULT_CONFIG,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Per arrival day: rows, repeated rows, missing ids, non-final statuses, unregistered and late rows.

    Identical rows are folded first (NULLs equal), then counted per day and version with
    their multiplicity, so the registry join sees one row per day and version. Identical rows
    are found by a 128-bit fingerprint, so their texts are read but not shuffled. A daily
    job passes ``start`` and ``end`` to profile only the days that arrived, which prunes the
    scan to those days. Without them every day is profiled.
    """
    if start is not None or end is not None:
        runs = runs.where(flt.day_between(start, end))
    status = F.col("msg.status")
    facts = runs.select(
        "datestr", F.col("msg.testcase_uuid").alias("testcase_uuid"),
        (status.isNull() | ~status.isin(*config.final_statuses)).alias("non_final"),
        (C.event_day("datestr") > F.to_date("ts")).alias("late"), *C.fingerprint(runs))
    folded = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("n"))
    uuid = F.col("testcase_uuid")
    missing = uuid.isNull() | (uuid == "")

    def n_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))).cast("long")

    per = folded.groupBy("datestr", "testcase_uuid").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        n_where(missing).alias("missing_uuid"),
        n_where(F.col("non_final")).alias("non_final_status"),
        n_where(F.col("late")).alias("late_rows"),
    )
    known = registry.select(F.col("uuid").alias("testcase_uuid")).distinct().withColumn("_known", F.lit(True))
    flagged = per.join(known, "testcase_uuid", "left")
    unregistered = (
        F.col("testcase_uuid").isNotNull() & (F.col("testcase_uuid") != "") & F.col("_known").isNull()
    )
    return flagged.groupBy("datestr").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.sum("missing_uuid").alias("missing_uuid"),
        F.sum("non_final_status").alias("non_final_status"),
        F.sum(F.when(unregistered, F.col("rows")).otherwise(F.lit(0))).cast("long").alias("unregistered"),
        F.sum("late_rows").alias("late_rows"),
    )


def arrival_lag_profile(runs: DataFrame, probes: DataFrame) -> DataFrame:
    """How many days after the event each CI run and probe result arrived, per source."""
    r = runs.where(F.col("ts").isNotNull()).select(
        F.lit("test_runs").alias("source"), F.datediff(C.event_day("datestr"), F.to_date("ts")).alias("lag_days")
    )
    p = probes.where(F.col("msg.starttime").isNotNull()).select(
        F.lit("probe_results").alias("source"),
        F.datediff(C.event_day("datestr"), F.to_date("msg.starttime")).alias("lag_days"),
    )
    counts = r.unionByName(p).groupBy("source", "lag_days").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("source"))
    return counts.select("source", F.col("lag_days").cast("int"), "rows", C.percent(F.col("rows"), total).alias("share"))


def unregistered_probe_tests(
    probes: DataFrame, registry: DataFrame, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Test URIs that probes exercise but no suite has registered: volume and last day seen."""
    flt.check_range(start, end)
    rows = reports.probe_rows(flt.date_range(probes, start, end), config).where(F.col("test").isNotNull())
    per = rows.groupBy("test_uri").agg(
        F.count(F.lit(1)).alias("probes"), count_where(~F.col("passed")).alias("failures"), F.max("datestr").alias("last_day")
    )
    known = registry.select(F.col("uri").alias("test_uri")).distinct()
    return per.join(known, "test_uri", "left_anti")


def city_failure_hotspots(
    probes: DataFrame, registry: DataFrame, suite: str, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per city: probe failures of the suite's registered tests, rate and failing tests."""
    suite = config.resolve_suite(suite)
    per_city = reports.probe_city_counts(probes, start, end, config)
    uris = registered_uris(registry, suite).select(F.col("uri").alias("test_uri"))
    return (
        per_city.join(uris, "test_uri", "left_semi")
        .groupBy("city")
        .agg(
            F.sum("failed_count").alias("failed_count"),
            F.sum("total_count").alias("total_count"),
            count_where(F.col("failed_count") > 0).alias("failing_tests"),
        )
        .select(
            "city", "failed_count", "total_count", C.percent("failed_count", "total_count").alias("failure_rate"), "failing_tests"
        )
    )


def failure_report_by_action(report: DataFrame, days: int, as_of: date) -> DataFrame:
    """Failure-report counts per suite and failed action over the trailing window."""
    window = flt.lookback(report, days, as_of, inclusive=False)
    return window.groupBy("suite", "action_failure").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("test_uri").alias("tests"),
        F.count_distinct("city_id").alias("cities"),
    )


def top_error_messages(report: DataFrame, k: int = 5) -> DataFrame:
    """Per suite, the ``k`` most frequent error headlines (first line of the message)."""
    headlines = report.where(F.col("error_message").isNotNull()).select(
        "suite", F.substring_index("error_message", "\n", 1).alias("headline"), "test_uri"
    )
    per = headlines.groupBy("suite", "headline").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("test_uri").alias("tests")
    )
    ranked = top_k(per, ["suite"], [F.col("occurrences").desc(), F.col("headline").asc()], k)
    return ranked.select("suite", "rank", "headline", "occurrences", "tests")


def pipeline_service_blame(
    runs: DataFrame, pipelines: DataFrame, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per first changed service of a pipeline: counted runs, failures, pass rate, tests.

    Counted runs in ``[start, end]`` pair with every change event of their pipeline in the same
    range that names a first service (the excluded test-only service included, so its rate can
    be compared). Runs are counted per ``(pipeline, version)`` and events per pipeline before
    the join; the counts multiply, as the pairs would.
    """
    per_run = _counted(runs, start, end, config).groupBy(
        F.col("msg.pipelinerun_uuid").alias("_pipeline"), F.col("msg.testcase_uuid").alias("testcase_uuid")
    ).agg(count_where(_passed(config)).alias("_passed"), F.count(F.lit(1)).alias("_total"))
    events = (
        flt.date_range(pipelines, start, end)
        .select(
            F.col("msg.pipelinerun.uuid").alias("_pipeline"),
            flt.first_service("msg.pipelinerun.changeScope.services").alias("service"),
        )
        .where(F.col("service").isNotNull())
        .groupBy("_pipeline", "service")
        .agg(F.count(F.lit(1)).alias("_events"))
    )
    pairs = per_run.join(events, "_pipeline", "inner")
    out = pairs.groupBy("service").agg(
        F.sum(F.col("_total") * F.col("_events")).alias("runs"),
        F.sum(F.col("_passed") * F.col("_events")).alias("passed"),
        F.count_distinct("testcase_uuid").alias("tests"),
    )
    return out.select(
        "service", "runs", (F.col("runs") - F.col("passed")).alias("failed"), "passed",
        C.percent("passed", "runs").alias("pass_rate"), "tests",
    )


def suite_flakiness_trend(
    runs: DataFrame, registry: DataFrame, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per registered suite and week: versions with counted runs, how many were flagged unsound.

    Weeks start on Monday of the arrival day. ``unsound_share`` is the rounded percentage of
    the week's active versions with at least one unsound counted run.
    """
    unsound = F.col("msg.test_stability_type") == config.unsound_marker
    per = _counted(runs, start, end, config).groupBy(
        F.col("msg.testcase_uuid").alias("testcase_uuid"), C.week_start(C.event_day("datestr")).alias("week_start")
    ).agg(F.max(unsound.cast("int")).alias("_unsound"))
    return (
        per.join(_suite_uuids(registry), "testcase_uuid", "inner")
        .groupBy("suite", "week_start")
        .agg(F.count(F.lit(1)).alias("active_tests"), F.sum("_unsound").cast("long").alias("unsound_tests"))
        .select("suite", "week_start", "active_tests", "unsound_tests",
                C.percent("unsound_tests", "active_tests").alias("unsound_share"))
    )


def team_reliability(
    runs: DataFrame,
    registry: DataFrame,
    tracker,
    start: date,
    end: date,
    team_field: str = "Team",
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Per registered suite and owning team: tests, CI pass counts and pass rate.

    A registered test belongs to the teams named in the ``team_field`` of the tracker issues
    whose test URI field equals one of its registered URIs exactly; a version with several
    owning teams counts once for each, and once per team however many URIs lead there. Runs
    are counted per version first, then mapped to ``(suite, team)`` pairs.
    """
    per_uuid = _counted(runs, start, end, config).groupBy(F.col("msg.testcase_uuid").alias("uuid")).agg(
        count_where(_passed(config)).alias("passed"), F.count(F.lit(1)).alias("total")
    )
    tests = registry.select("suite", "uuid", "uri").distinct()
    uris = flt.issue_attribute(tracker.fields, config.uri_field, "uri").where(F.col("uri").isNotNull())
    teams = flt.issue_attribute(tracker.fields, team_field, "team").where(F.col("team").isNotNull())
    owners = uris.join(teams, "issue_id", "inner").select("uri", "team").distinct()
    owned = tests.join(owners, "uri", "inner").select("suite", "uuid", "team").distinct()
    return (
        per_uuid.join(owned, "uuid", "inner")
        .groupBy("suite", "team")
        .agg(
            F.count_distinct("uuid").alias("tests"),
            F.sum("passed").alias("passed"),
            F.sum("total").alias("total"),
        )
        .select("suite", "team", "tests", "passed", "total", C.percent("passed", "total").alias("pass_rate"))
    )


def unsound_step_hotspots(
    runs: DataFrame, registry: DataFrame, days: int, as_of: date, k: int = 10, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per registered suite, the ``k`` failed steps most often seen in runs flagged unsound.

    Over the failed gated runs of the trailing window (inclusive), each failed step counts its
    failures and those in runs whose stability type is the unsound marker; a step failing
    mostly in unsound runs is flaky rather than broken. ``tests`` counts the versions with the
    step failing in an unsound run. Steps are counted per version first.
    """
    failing = reports.failing_run_rows(runs, days, as_of, config)
    unsound = F.coalesce(F.col("msg.test_stability_type") == config.unsound_marker, F.lit(False))
    per = (
        failing.select(
            F.col("msg.testcase_uuid").alias("testcase_uuid"),
            unsound.alias("_unsound"),
            F.explode(C.failed_actions("msg.test_scopes")).alias("action"),
        )
        .groupBy("testcase_uuid", "action")
        .agg(F.count(F.lit(1)).alias("_failures"), count_where(F.col("_unsound")).alias("_unsound_failures"))
    )
    by_suite = (
        per.join(_suite_uuids(registry), "testcase_uuid", "inner")
        .groupBy("suite", "action")
        .agg(
            F.sum("_failures").alias("failures"),
            F.sum("_unsound_failures").alias("unsound_failures"),
            count_where(F.col("_unsound_failures") > 0).alias("tests"),
        )
        .where(F.col("unsound_failures") > 0)
        .withColumn("unsound_share", C.percent("unsound_failures", "failures"))
    )
    order = [F.col("unsound_failures").desc(), F.col("failures").desc(), F.col("action").asc()]
    return top_k(by_suite, ["suite"], order, k).select(
        "suite", "rank", "action", "unsound_failures", "failures", "unsound_share", "tests"
    )


def probe_city_regressions(
    probes: DataFrame,
    registry: DataFrame,
    start: date,
    end: date,
    min_rise: float = 10.0,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Per registered suite and city: weeks whose probe failure rate rose by ``min_rise``
    points or more over the week before.

    Weeks start on Monday of the arrival day. Probes are counted per (parent URI, city, week)
    before the registry join; consecutive weeks pair by an equi-join on the week shifted by
    seven days, so no week is compared with more than its predecessor.
    """
    flt.check_range(start, end)
    rows = reports.probe_rows(flt.date_range(probes, start, end), config)
    per = rows.groupBy("test_uri", F.col("city_key").alias("city"), C.week_start(C.event_day("datestr")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("_total"), count_where(~F.col("passed")).alias("_failed")
    )
    uris = registered_uris(registry, None).withColumnRenamed("uri", "test_uri")
    weekly = (
        per.join(uris, "test_uri", "inner")
        .groupBy("suite", "city", "week_start")
        .agg(F.sum("_total").alias("probes"), F.sum("_failed").alias("failures"))
        .withColumn("failure_rate", C.percent("failures", "probes"))
    )
    prev = weekly.select(
        "suite", "city", F.date_add("week_start", 7).alias("week_start"), F.col("failure_rate").alias("prev_failure_rate")
    )
    return (
        weekly.join(prev, ["suite", "city", "week_start"], "inner")
        .withColumn("rise", C.round2(F.col("failure_rate") - F.col("prev_failure_rate")))
        .where(F.col("rise") >= min_rise)
        .select("suite", "city", "week_start", "probes", "failures", "prev_failure_rate", "failure_rate", "rise")
    )
