"""Reliability reports over the CI run log and the probe log.

Shape shared by the reports: filter and prune the log, aggregate per test version (or per
test URI) **before** touching the registry, then join the small aggregate to the registry.
The only shuffle of log data is the partial aggregate, so a version that owns a large
share of the log costs one row per map task, and the registry join never sees raw runs.

Functions ending in ``_by_suite`` compute every registered suite in one pass (``suite`` is
then ``None``) or one suite, keeping ``suite`` as a column; the single-suite reports drop it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.functions import columns as C
from testpulse.operators import filters as flt
from testpulse.operators import streaks
from testpulse.operators.aggregates import bucket_summary, count_where, nest_by_failures, numbered, pick, picked
from testpulse.operators.joins import (
    latest_run_rows,
    registered_uris,
    registry_uri_map,
    runs_with_pipelines,
)

RUN_REPORT_COLUMNS = [
    "testcase_uuid",
    "test_uri",
    "passed",
    "total",
    "pass_rate",
    "reliability_bucket",
    "test_stability_type",
    "stdout_uri",
    "service_routing_health_level",
    "tenancy",
    "position",
]


def _uuid() -> F.Column:
    return F.col("msg.testcase_uuid")


def _is_passed(config: Config) -> F.Column:
    return F.col("msg.status") == config.passed_status


def _drop_suite(df: DataFrame) -> DataFrame:
    return df.drop("suite")


# --------------------------------------------------------------------------- CI runs


def run_counts_by_uuid(runs: DataFrame, start: date, end: date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Counted runs per test version: ``passed``, ``total`` and the first run's attributes.

    Counted runs are the configured runner's runs in a final status with their day in
    ``[start, end]``. The first run is the earliest by ``(datestr, ts, stdout_uri)``.
    """
    counted = flt.counted_runs(flt.date_range(runs, start, end), config)
    return counted.groupBy(_uuid().alias("testcase_uuid")).agg(
        count_where(_is_passed(config)).alias("passed"),
        F.count(F.lit(1)).alias("total"),
        pick(
            ["datestr", "ts", "msg.stdout_uri"],
            [
                "msg.test_stability_type",
                "msg.stdout_uri",
                "msg.service_routing_health_level",
                "msg.tenancy",
            ],
        ).alias("_first"),
    )


def run_reliability_by_suite(
    runs: DataFrame,
    registry: DataFrame,
    start: date,
    end: date,
    suite: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """CI reliability per ``(suite, testcase_uuid)`` of registered versions.

    A version registered in two suites appears under both. ``position`` numbers the rows
    worst first within each suite.
    """
    flt.check_range(start, end)
    counts = run_counts_by_uuid(runs, start, end, config)
    uri_map = registry_uri_map(registry, suite).withColumnRenamed("uuid", "testcase_uuid")
    report = counts.join(uri_map, "testcase_uuid", "inner").select(
        "suite",
        "testcase_uuid",
        F.col("uri").alias("test_uri"),
        "passed",
        "total",
        C.percent("passed", "total").alias("pass_rate"),
        picked("_first", 0).alias("test_stability_type"),
        picked("_first", 1).alias("stdout_uri"),
        picked("_first", 2).alias("service_routing_health_level"),
        picked("_first", 3).alias("tenancy"),
    )
    report = report.withColumn("reliability_bucket", C.reliability_bucket("pass_rate", config))
    report = numbered(report, [F.col("pass_rate").asc(), F.col("testcase_uuid").asc()], ["suite"])
    return report.select("suite", *RUN_REPORT_COLUMNS)


def run_reliability(
    runs: DataFrame,
    registry: DataFrame,
    suite: str,
    start: date,
    end: date,
    config: Config = DEFAULT_CONFIG,
    max_days: int | None = None,
) -> DataFrame:
    """Per registered test version of ``suite``: CI pass counts, rate and bucket, worst first.

    Counted runs lie in ``[start, end]``, come from the configured runner and ended in a final
    status. Repeated runs count each time. Attributes come from the earliest counted run;
    ``test_uri`` from the newest registry row of the version. A suite with no registered
    tests gives an empty, typed result. ``suite`` may be a short alias; ``max_days`` optionally
    caps the length of the range.
    """
    flt.check_range(start, end, max_days)
    return _drop_suite(run_reliability_by_suite(runs, registry, start, end, config.resolve_suite(suite), config))


def run_reliability_buckets(report: DataFrame) -> DataFrame:
    """Bucket summary of a reliability report: four rows, best first."""
    return bucket_summary(report)


# --------------------------------------------------------------------------- probes


def probe_rows(probes: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Flat probe rows with the parent test URI, the normalised city and a pass flag."""
    t = F.col("msg.traitsmap.test")
    return probes.select(
        "datestr",
        F.col("msg.starttime").alias("starttime"),
        t.alias("test"),
        C.parent_uri(t).alias("test_uri"),
        F.col("msg.traitsmap.city").alias("city"),
        C.city_or_unknown("msg.traitsmap.city").alias("city_key"),
        F.col("msg.traitsmap.result").alias("result"),
        C.is_pass("msg.traitsmap.result", config.probe_pass_value).alias("passed"),
    )


def probe_city_counts(probes: DataFrame, start: date, end: date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Probe counts per ``(test_uri, city)`` over ``[start, end]``, with the last probe URI.

    The last probe is the greatest ``(datestr, starttime, test)`` of the group.
    """
    flt.check_range(start, end)
    rows = probe_rows(flt.date_range(probes, start, end), config)
    return rows.groupBy("test_uri", F.col("city_key").alias("city")).agg(
        F.count(F.lit(1)).alias("total_count"),
        count_where(~F.col("passed")).alias("failed_count"),
        pick(["datestr", "starttime", "test"], ["test"], last=True).alias("_last"),
    )


def probe_reliability_by_suite(
    probes: DataFrame,
    registry: DataFrame,
    start: date,
    end: date,
    suite: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Probe reliability per ``(suite, test_uri)`` of registered test URIs."""
    per_city = probe_city_counts(probes, start, end, config)
    per_test = per_city.groupBy("test_uri").agg(
        F.sum("total_count").alias("total_count"),
        F.sum("failed_count").alias("_failed"),
        count_where(F.col("failed_count") > 0).alias("failing_cities"),
        F.max("_last").alias("_last"),
    )
    uris = registered_uris(registry, suite).withColumnRenamed("uri", "test_uri")
    report = per_test.join(uris, "test_uri", "inner").select(
        "suite",
        "test_uri",
        (F.col("total_count") - F.col("_failed")).alias("passed_count"),
        "total_count",
        C.percent(F.col("total_count") - F.col("_failed"), "total_count").alias("pass_rate"),
        "failing_cities",
        picked("_last", 0).alias("probe_uri"),
    )
    report = report.withColumn("reliability_bucket", C.reliability_bucket("pass_rate", config))
    report = numbered(report, [F.col("pass_rate").asc(), F.col("test_uri").asc()], ["suite"])
    return report.select(
        "suite",
        "test_uri",
        "passed_count",
        "total_count",
        "pass_rate",
        "reliability_bucket",
        "failing_cities",
        "probe_uri",
        "position",
    )


def probe_reliability(
    probes: DataFrame,
    registry: DataFrame,
    suite: str,
    start: date,
    end: date,
    config: Config = DEFAULT_CONFIG,
    max_days: int | None = None,
) -> DataFrame:
    """Per registered test URI of ``suite``: probe pass counts, rate, bucket, failing cities.

    A probe belongs to the test its URI names once the last path segment (the variant) is
    removed; the match with the registry is exact. Only the result text ``true`` passes.
    ``suite`` may be a short alias; ``max_days`` optionally caps the length of the range.
    """
    flt.check_range(start, end, max_days)
    return _drop_suite(probe_reliability_by_suite(probes, registry, start, end, config.resolve_suite(suite), config))


def probe_city_failures(
    probes: DataFrame, registry: DataFrame, suite: str, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per registered test URI and city with a failed probe: counts, rate and rank in the test.

    ``city_rank`` orders a test's cities by failures, most first, then by name.
    """
    suite = config.resolve_suite(suite)
    per_city = probe_city_counts(probes, start, end, config).where(F.col("failed_count") > 0)
    uris = registered_uris(registry, suite).select(F.col("uri").alias("test_uri"))
    out = per_city.join(uris, "test_uri", "left_semi").select(
        "test_uri",
        "city",
        "failed_count",
        "total_count",
        C.percent("failed_count", "total_count").alias("failure_rate"),
    )
    return numbered(out, [F.col("failed_count").desc(), F.col("city").asc()], ["test_uri"], "city_rank")


def probe_city_failure_lists(
    probes: DataFrame, registry: DataFrame, suite: str, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per registered test URI with probes: its failing cities as one list, most failures first.

    Each element carries ``city, failed_count, total_count, failure_rate``; ties on failures
    order by city. A test whose probes all passed has an empty list. The list is built from
    per-city counts, so its length is bounded by the number of cities.
    """
    suite = config.resolve_suite(suite)
    per_city = probe_city_counts(probes, start, end, config)
    uris = registered_uris(registry, suite).select(F.col("uri").alias("test_uri"))
    rows = per_city.join(uris, "test_uri", "left_semi").withColumn(
        "failure_rate", C.percent("failed_count", "total_count")
    )
    totals = rows.groupBy("test_uri").agg(F.sum("total_count").alias("total_count"))
    lists = nest_by_failures(rows, "test_uri", ["city", "failed_count", "total_count", "failure_rate"],
                             "failed_count", "city_failures")
    return totals.join(lists, "test_uri", "inner").select("test_uri", "total_count", "city_failures")


# --------------------------------------------------------------------------- unsound


def unsound_tests_by_suite(
    runs: DataFrame,
    registry: DataFrame,
    days: int,
    as_of: date,
    suite: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Registered versions with unsound counted runs in the trailing window.

    ``avg_reliability`` is the mean of the non-NULL reliability of those runs, summed as
    decimals so the result does not depend on the order of the rows, then rounded to two
    places; 0 when every value is NULL.
    """
    window = flt.lookback(runs, days, as_of, inclusive=True)
    unsound = flt.unsound_runs(flt.counted_runs(window, config), config)
    per_uuid = unsound.groupBy(_uuid().alias("testcase_uuid")).agg(
        F.avg(F.col("msg.reliability_pct").cast("decimal(30,12)")).alias("_mean"),
        F.max("msg.test_stability_type").alias("stability_type"),
    )
    uri_map = registry_uri_map(registry, suite).withColumnRenamed("uuid", "testcase_uuid")
    report = per_uuid.join(uri_map, "testcase_uuid", "inner").select(
        "suite",
        "testcase_uuid",
        F.col("uri").alias("test_uri"),
        F.coalesce(C.round2(F.col("_mean").cast("double")), F.lit(0.0)).alias("avg_reliability"),
        "stability_type",
    )
    report = report.withColumn("reliability_bucket", C.reliability_bucket("avg_reliability", config))
    report = numbered(report, [F.col("avg_reliability").asc(), F.col("testcase_uuid").asc()], ["suite"])
    return report.select(
        "suite", "testcase_uuid", "test_uri", "avg_reliability", "reliability_bucket", "stability_type", "position"
    )


def unsound_tests(
    runs: DataFrame,
    registry: DataFrame,
    suite: str,
    days: int,
    as_of: date,
    config: Config = DEFAULT_CONFIG,
    max_days: int | None = None,
) -> DataFrame:
    """Registered versions of ``suite`` with unsound runs in the last ``days`` days (inclusive).

    ``suite`` may be a short alias; ``max_days`` optionally caps the lookback.
    """
    flt.check_days(days, max_days)
    return _drop_suite(unsound_tests_by_suite(runs, registry, days, as_of, config.resolve_suite(suite), config))


# --------------------------------------------------------------------------- failing


def failing_run_rows(runs: DataFrame, days: int, as_of: date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Failed runs of the configured runner in the trailing window, with a non-empty uuid."""
    window = flt.lookback(runs, days, as_of, inclusive=True)
    return flt.require_keys(flt.failed_runs(window, config), ["msg.testcase_uuid"], non_empty=True)


def failing_action_counts(failing: DataFrame) -> DataFrame:
    """Per ``(testcase_uuid, action)``, occurrences of the action over failing runs.

    Rows with a NULL action carry the run-level aggregate: the number of failing runs and the
    newest failure. One scan and one shuffle serve both.
    """
    actions = F.coalesce(C.failed_actions("msg.test_scopes"), F.array().cast("array<string>"))
    with_run_marker = F.concat(F.array(F.lit(None).cast("string")), actions)
    return (
        failing.select(
            _uuid().alias("testcase_uuid"), F.explode(with_run_marker).alias("action"), "datestr", "ts",
            *(f"msg.{name}" for name in ("status", "test_stability_type", "tenancy", "stdout_uri", "stderr_uri")),
        )
        .groupBy("testcase_uuid", "action")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            pick(
                ["datestr", "ts", "stdout_uri"], ["status", "test_stability_type", "tenancy", "stdout_uri", "stderr_uri"], last=True
            ).alias("_newest"),
        )
    )


def failing_tests_by_suite(
    runs: DataFrame,
    registry: DataFrame,
    days: int,
    as_of: date,
    suite: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Registered versions with failed runs in the trailing window, most failures first."""
    counts = failing_action_counts(failing_run_rows(runs, days, as_of, config))
    per_uuid = counts.groupBy("testcase_uuid").agg(
        F.sum(F.when(F.col("action").isNull(), F.col("occurrences"))).alias("failed_count"),
        F.max(F.when(F.col("action").isNull(), F.col("_newest"))).alias("_newest"),
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("action").isNotNull(),
                    F.struct(F.col("action").alias("action"), F.col("occurrences").alias("count")),
                )
            )
        ).alias("failed_actions"),
    )
    uri_map = registry_uri_map(registry, suite).withColumnRenamed("uuid", "testcase_uuid")
    report = per_uuid.join(uri_map, "testcase_uuid", "inner").select(
        "suite",
        "testcase_uuid",
        "uri",
        "failed_count",
        picked("_newest", 0).alias("status"),
        picked("_newest", 1).alias("test_stability_type"),
        picked("_newest", 2).alias("tenancy"),
        picked("_newest", 3).alias("stdout_uri"),
        picked("_newest", 4).alias("stderr_uri"),
        "failed_actions",
    )
    return numbered(report, [F.col("failed_count").desc(), F.col("testcase_uuid").asc()], ["suite"])


def failing_tests(
    runs: DataFrame,
    registry: DataFrame,
    suite: str,
    days: int,
    as_of: date,
    config: Config = DEFAULT_CONFIG,
    max_days: int | None = None,
) -> DataFrame:
    """Registered versions of ``suite`` that failed in the last ``days`` days (inclusive).

    Carries the newest failure's status, stability, tenancy and log links, and
    ``failed_actions``: each failed step name with its count, sorted by name. ``suite`` may be
    a short alias; ``max_days`` optionally caps the lookback.
    """
    flt.check_days(days, max_days)
    return _drop_suite(failing_tests_by_suite(runs, registry, days, as_of, config.resolve_suite(suite), config))


def failing_test_actions_by_suite(
    runs: DataFrame,
    registry: DataFrame,
    days: int,
    as_of: date,
    suite: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Per ``(suite, testcase_uuid, action)``: occurrences of the failed step in the window."""
    counts = failing_action_counts(failing_run_rows(runs, days, as_of, config)).where(F.col("action").isNotNull())
    regs = registry_uri_map(registry, suite).select("suite", F.col("uuid").alias("testcase_uuid"))
    return counts.join(regs, "testcase_uuid", "inner").select("suite", "testcase_uuid", "action", "occurrences")


def failing_test_actions(
    runs: DataFrame, registry: DataFrame, suite: str, days: int, as_of: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per registered failing version of ``suite`` and step name: how often the step failed."""
    suite = config.resolve_suite(suite)
    return _drop_suite(failing_test_actions_by_suite(runs, registry, days, as_of, suite, config))


def run_failed_actions(runs: DataFrame) -> DataFrame:
    """Every failed step named in the scope text of every run, one row per occurrence."""
    return runs.select(
        "datestr",
        "ts",
        _uuid().alias("testcase_uuid"),
        F.col("msg.stdout_uri").alias("stdout_uri"),
        F.posexplode(C.failed_actions("msg.test_scopes")).alias("_pos", "action"),
    ).select(
        "datestr", "ts", "testcase_uuid", "stdout_uri", (F.col("_pos") + 1).cast("int").alias("entry_index"), "action"
    )


def current_failure_streaks(
    runs: DataFrame, registry: DataFrame, suite: str, days: int, as_of: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Registered versions of ``suite`` still failing: failed runs since their last pass.

    Counted gated runs of the trailing window (inclusive) are ordered by ``(datestr, ts,
    stdout_uri)``, a NULL log link ranking first. The last passing run of a version is a
    grouped maximum; the streak is the number of failed runs ordered after it (all failed runs
    when the window has no pass). ``since`` is the day of the first run of the streak,
    ``last_pass`` the day of the last pass (NULL if none). No window over a version's runs is
    needed, so a version with a huge history is never ordered in one task.
    """
    suite = config.resolve_suite(suite)
    window = flt.lookback(runs, days, as_of, inclusive=True)
    counted = flt.counted_runs(window, config).where(_uuid().isNotNull())
    key = F.struct(F.col("datestr").alias("d"), F.col("ts").alias("t"), F.coalesce("msg.stdout_uri", F.lit("")).alias("o"))
    last_pass = (
        counted.where(_is_passed(config))
        .groupBy(_uuid().alias("_uuid"))
        .agg(F.max(key).alias("_last_pass"))
    )
    failed = counted.where(~_is_passed(config)).select(_uuid().alias("_uuid"), key.alias("_key"))
    after = failed.join(last_pass, "_uuid", "left").where(
        F.col("_last_pass").isNull() | (F.col("_key") > F.col("_last_pass"))
    )
    streaks = after.groupBy(F.col("_uuid").alias("testcase_uuid")).agg(
        F.count(F.lit(1)).alias("streak"),
        F.min("_key.d").alias("since"),
        F.max(F.col("_last_pass.d")).alias("last_pass"),
    )
    uri_map = registry_uri_map(registry, suite).select(F.col("uuid").alias("testcase_uuid"), "uri")
    out = streaks.join(uri_map, "testcase_uuid", "inner").select(
        "testcase_uuid", "uri", "streak", "since", "last_pass"
    )
    return numbered(out, [F.col("streak").desc(), F.col("testcase_uuid").asc()])


def longest_failure_streaks(
    runs: DataFrame, registry: DataFrame, suite: str, days: int, as_of: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per registered version of ``suite``: longest and current runs of consecutive failures.

    Counted gated runs of the trailing window (inclusive), ordered by ``(datestr, ts,
    stdout_uri, status)`` with a NULL log link first. ``longest_streak`` is the longest run of
    consecutive failed runs, ``current_streak`` the failed runs after the last pass, ``runs``
    all counted runs. Versions with at least one failure are listed, longest streak first.
    Summaries are built per second, hour and day before the whole history is combined, so no
    task orders more than one of those pieces.
    """
    suite = config.resolve_suite(suite)
    window = flt.lookback(runs, days, as_of, inclusive=True)
    counted = flt.counted_runs(window, config).where(_uuid().isNotNull())
    events = counted.select(
        _uuid().alias("testcase_uuid"),
        "datestr",
        F.date_trunc("hour", "ts").alias("_hour"),
        F.date_trunc("second", "ts").alias("_second"),
        "ts",
        F.coalesce("msg.stdout_uri", F.lit("")).alias("_log"),
        F.col("msg.status").alias("_status"),
        *streaks.event_summary(~_is_passed(config)),
    )
    seconds = streaks.combine(events, ["testcase_uuid", "datestr", "_hour", "_second"], ["ts", "_log", "_status"])
    hours = streaks.combine(seconds, ["testcase_uuid", "datestr", "_hour"], ["_second"])
    day_summaries = streaks.combine(hours, ["testcase_uuid", "datestr"], ["_hour"])
    history = streaks.combine(day_summaries, ["testcase_uuid"], ["datestr"]).where(F.col("best") > 0)
    uri_map = registry_uri_map(registry, suite).select(F.col("uuid").alias("testcase_uuid"), "uri")
    out = history.join(uri_map, "testcase_uuid", "inner").select(
        "testcase_uuid",
        "uri",
        F.col("n").alias("runs"),
        F.col("best").alias("longest_streak"),
        F.col("suffix").alias("current_streak"),
    )
    return numbered(out, [F.col("longest_streak").desc(), F.col("testcase_uuid").asc()])


# --------------------------------------------------------------------------- catalogue-scoped reports


def runs_with_changes(
    runs: DataFrame, pipelines: DataFrame, start: date, end: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Runs in ``[start, end]`` paired with their pipeline's change events in the same range.

    Events whose first changed service is the excluded one (or that list no service) pair
    with nothing.
    """
    flt.check_range(start, end)
    pairs = runs_with_pipelines(runs, pipelines, start, end, config.excluded_service)
    return pairs.select(
        F.col("datestr").alias("run_datestr"),
        "event_datestr",
        _uuid().alias("testcase_uuid"),
        F.col("msg.pipelinerun_uuid").alias("pipelinerun_uuid"),
        F.col("msg.runner").alias("runner"),
        F.col("msg.status").alias("status"),
        "first_service",
    )


def change_scoped_reliability(
    runs: DataFrame,
    pipelines: DataFrame,
    cases: DataFrame,
    start: date,
    end: date,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Per active test URI: pass rate in whole percents over runs with a qualifying change.

    ``cases`` are ``(uuid, uri)`` rows (repeats kept). Every combination of a counted run, a
    case row of its version and a qualifying change event of its pipeline counts once. The
    combinations are never materialised: runs are counted per ``(uuid, pipeline)``, events
    per pipeline and case rows per ``(uuid, uri)``, and the counts multiply.
    """
    flt.check_range(start, end)
    case_mult = cases.groupBy("uuid", "uri").agg(F.count(F.lit(1)).alias("_case_rows"))
    versions = cases.select(F.col("uuid").alias("_uuid")).distinct()
    counted = flt.counted_runs(flt.date_range(runs, start, end), config).join(versions, _uuid() == F.col("_uuid"), "left_semi")
    run_counts = counted.groupBy(
        _uuid().alias("uuid"), F.col("msg.pipelinerun_uuid").alias("_pipeline_uuid")
    ).agg(count_where(_is_passed(config)).alias("_passed"), F.count(F.lit(1)).alias("_total"))
    events = (
        flt.exclude_test_only(flt.date_range(pipelines, start, end), config.excluded_service)
        .groupBy(F.col("msg.pipelinerun.uuid").alias("_pipeline_uuid"))
        .agg(F.count(F.lit(1)).alias("_events"))
    )
    per_uuid = (
        run_counts.join(events, "_pipeline_uuid", "inner")
        .groupBy("uuid")
        .agg(
            F.sum(F.col("_passed") * F.col("_events")).alias("_passed"),
            F.sum(F.col("_total") * F.col("_events")).alias("_total"),
        )
    )
    per_uri = (
        per_uuid.join(case_mult, "uuid", "inner")
        .groupBy(F.col("uri").alias("test_uri"))
        .agg(
            F.sum(F.col("_passed") * F.col("_case_rows")).alias("passed_count"),
            F.sum(F.col("_total") * F.col("_case_rows")).alias("total_count"),
        )
    )
    return per_uri.select(
        "test_uri",
        C.whole_percent("passed_count", "total_count").alias("pass_rate"),
        "passed_count",
        "total_count",
    ).withColumn("reliability_bucket", C.reliability_bucket("pass_rate", config))


def latest_runs(runs: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Run rows at the time of each version's newest gated run, whatever their runner."""
    rows = latest_run_rows(runs, config.run_history_floor, config)
    return rows.select(
        _uuid().alias("testcase_uuid"),
        "ts",
        "datestr",
        F.col("msg.runner").alias("runner"),
        F.col("msg.status").alias("status"),
        F.col("msg.test_stability_type").alias("test_stability_type"),
        F.col("msg.reliability_pct").alias("reliability_pct"),
    )


def currently_unsound(
    runs: DataFrame,
    current_cases: DataFrame,
    members: DataFrame,
    days: int,
    as_of: date,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Suite tests whose latest gated run is flagged unsound and lies in the trailing window.

    ``current_cases`` holds ``(uuid, asset_uuid, uri)``; ``members`` the suite's tracker URIs
    (column ``test_uri``). The latest run is found first; the window and the unsound filter
    apply to the rows at that time, so a test that recovered is not reported. Runs that arrived
    after ``as_of`` count nowhere, so a replay of a past day sees the log as it was then.
    """
    cases = current_cases.select("uuid", "asset_uuid", "uri").distinct()
    latest = latest_run_rows(runs, config.run_history_floor, config, as_of)
    window = flt.lookback(latest, days, as_of, inclusive=False)
    candidates = flt.unsound_runs(window, config).select(
        _uuid().alias("uuid"),
        F.col("msg.test_stability_type").alias("test_stability_type"),
        F.col("msg.reliability_pct").alias("reliability_pct"),
    )
    uuid_uri = cases.select("uuid", "uri").distinct()
    uuid_asset = cases.select("uuid", "asset_uuid").distinct()
    member_uris = members.select(F.col("test_uri").alias("uri")).distinct()
    return (
        candidates.join(uuid_uri, "uuid", "inner")
        .join(member_uris, "uri", "left_semi")
        .join(uuid_asset, "uuid", "inner")
        .select("uri", "asset_uuid", "test_stability_type", "reliability_pct")
        .distinct()
    )


def probe_variant_reliability(
    probes: DataFrame,
    active_uris: DataFrame,
    start: date,
    end: date,
    as_of: date,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Per full probe URI of active tests: pass rate in whole percents, future days excluded.

    ``active_uris`` has a ``test_uri`` column. Counts are summed per probe URI first and the
    membership test runs on those sums.
    """
    flt.check_range(start, end)
    last = min(end, as_of)
    rows = probe_rows(flt.date_range(probes, start, last), config)
    per_test = rows.groupBy(F.col("test").alias("tc")).agg(
        count_where(F.col("passed")).alias("passed_count"), F.count(F.lit(1)).alias("total_count")
    )
    active = active_uris.select(F.col("test_uri").alias("_active_uri"))
    kept = per_test.join(active, C.parent_uri("tc") == F.col("_active_uri"), "left_semi")
    return kept.select(
        "tc",
        C.whole_percent("passed_count", "total_count").alias("pass_rate"),
        "passed_count",
        "total_count",
    ).withColumn("reliability_bucket", C.reliability_bucket("pass_rate", config))


def probe_daily_rollup(probes: DataFrame, start: date, end: date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Probe pass and total counts per arrival day, full probe URI and raw city."""
    rows = probe_rows(flt.date_range(probes, start, end), config)
    return rows.groupBy("datestr", "test", "city").agg(
        count_where(F.col("passed")).alias("passed_count"), F.count(F.lit(1)).alias("total_count")
    )


def failure_details(report: DataFrame, lob: str, days: int, as_of: date) -> DataFrame:
    """Row-level failures of one suite (short name, exact) from the flat failure report."""
    kept = flt.lookback(report.where(F.col("suite") == lob), days, as_of, inclusive=False)
    return kept.select(
        "datestr",
        "test_uri",
        "city_id",
        "city_name",
        "action_failure",
        "error_message",
        "error_assertions",
        "run_status",
        "stdout_uri",
        "stderr_uri",
    )


# --------------------------------------------------------------------------- display columns


def run_report_display(report: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """CI report with its display columns: short name, severity, analytics link."""
    return report.select(
        "testcase_uuid",
        "test_uri",
        "pass_rate",
        "reliability_bucket",
        "position",
        C.leaf_name("test_uri").alias("name"),
        C.severity("reliability_bucket").alias("severity"),
        C.detail_link("test_uri", config.analytics_link_base, lower=True).alias("detail_link"),
    )


def probe_report_display(report: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Probe report with display columns; the probe link keeps the URI's case."""
    return report.select(
        "test_uri",
        "probe_uri",
        "pass_rate",
        "reliability_bucket",
        "position",
        C.leaf_name("test_uri").alias("name"),
        C.severity("reliability_bucket").alias("severity"),
        C.detail_link("test_uri", config.analytics_link_base, lower=True).alias("detail_link"),
        C.detail_link("probe_uri", config.probe_link_base, lower=False).alias("probe_link"),
    )


def failing_report_display(report: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Failing-tests report with display columns; the analytics link keeps the URI's case."""
    return report.select(
        "testcase_uuid",
        "uri",
        "failed_count",
        "test_stability_type",
        "position",
        C.leaf_name("uri").alias("name"),
        C.stability_label("test_stability_type").alias("stability_label"),
        C.detail_link("uri", config.analytics_link_base, lower=False).alias("detail_link"),
    )


def unsound_report_display(report: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Unsound-tests report with display columns: name, stability word, band, link."""
    return report.select(
        "testcase_uuid",
        "test_uri",
        "avg_reliability",
        "reliability_bucket",
        "position",
        C.leaf_name("test_uri").alias("name"),
        C.stability_suffix("stability_type").alias("stability_label"),
        C.reliability_band("avg_reliability").alias("band"),
        C.detail_link("test_uri", config.analytics_link_base, lower=True).alias("detail_link"),
    )


def stability_labels(runs: DataFrame) -> DataFrame:
    """Every stability type in the run log with the two display words shown for it."""
    return (
        runs.groupBy(F.col("msg.test_stability_type").alias("test_stability_type"))
        .agg(F.count(F.lit(1)).alias("runs"))
        .select(
            "test_stability_type",
            C.stability_label("test_stability_type").alias("failing_label"),
            C.stability_suffix("test_stability_type").alias("unsound_label"),
            "runs",
        )
    )
