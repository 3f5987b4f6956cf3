"""Why registered tests fail: errors, failures on the same change, and tests that fail together."""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.functions import columns as C
from testpulse.operators import filters as flt
from testpulse.operators.aggregates import count_where, numbered
from testpulse.operators.joins import registered_uuids, registry_uri_map
from testpulse.session import checkpoint_folder
from testpulse.sources.folders import VersionedTable

# Tests of one pipeline that are paired in one task; more are split into blocks.
PAIRED_TESTS = 500


def _pipeline_runs(runs: DataFrame, config: Config) -> DataFrame:
    """Counted runs that name both their test version and their pipeline."""
    return flt.require_keys(flt.counted_runs(runs, config), ["msg.testcase_uuid", "msg.pipelinerun_uuid"], non_empty=True)


def failing_error_summary(
    runs: DataFrame, registry: DataFrame, suite: str, days: int, as_of: date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Errors of each registered failing version of ``suite`` in the last ``days`` days (inclusive).

    An error is the first line of a run's error text with every number replaced by ``#``, so the
    same failure at another line, port or time counts as the same error. ``earlier`` counts it
    before the window: 0 marks a new error. Log link and time come from its newest run. One scan
    covers the window and what lies before it; texts are cut to their error before the shuffle.
    """
    suite = config.resolve_suite(suite)
    flt.check_days(days)
    failed = flt.require_keys(flt.failed_runs(flt.date_range(runs, None, as_of), config), ["msg.testcase_uuid"], non_empty=True)
    text = F.col("msg.test_run_error_results")
    recent = C.event_day("datestr") >= F.lit(as_of - timedelta(days=int(days)))
    errors = failed.where(text.isNotNull() & (text != "")).select(
        F.col("msg.testcase_uuid").alias("testcase_uuid"),
        F.regexp_replace(F.substring_index(text, "\n", 1), "[0-9]+", "#").alias("error"),
        recent.alias("recent"), "ts", F.col("msg.stdout_uri").alias("stdout_uri"),
    )
    counts = errors.groupBy("testcase_uuid", "error").agg(
        count_where(F.col("recent")).alias("occurrences"),
        count_where(~F.col("recent")).alias("earlier"),
        F.max(F.when(F.col("recent"), F.struct("ts", "stdout_uri"))).alias("_newest"),
    ).where(F.col("occurrences") > 0)
    uuids = registered_uuids(registry, suite).select(F.col("uuid").alias("testcase_uuid"))
    out = counts.join(uuids, "testcase_uuid", "left_semi").select(
        "testcase_uuid", "error", "occurrences", "earlier", F.col("_newest.ts").alias("last_ts"), F.col("_newest.stdout_uri").alias("stdout_uri"))
    return numbered(out, [F.col("occurrences").desc(), F.col("error").asc()], ["testcase_uuid"], "error_rank")


def failure_report_rows(runs: DataFrame, registry: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The flat failure report: every failed run of a registered version, once per suite that has it.

    ``action_failure`` is the first failed step. Texts and links are the run's own; repeated runs stay.
    """
    failed = flt.require_keys(flt.failed_runs(runs, config), ["msg.testcase_uuid"], non_empty=True)
    tests = registry_uri_map(registry).select("suite", F.col("uuid").alias("_uuid"), F.col("uri").alias("test_uri"))
    return failed.join(tests, F.col("msg.testcase_uuid") == F.col("_uuid")).select(
        "datestr", F.regexp_replace("suite", f"^{re.escape(config.suite_prefix)}", "").alias("suite"), "test_uri",
        F.try_element_at(C.failed_actions("msg.test_scopes"), F.lit(1)).alias("action_failure"), F.col("msg.test_run_error_results").alias("error_message"),
        F.col("msg.status").alias("run_status"), F.col("msg.stdout_uri").alias("stdout_uri"), F.col("msg.stderr_uri").alias("stderr_uri"))


def build_failure_report(spark: SparkSession, runs: DataFrame, registry: DataFrame, report_path: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Write the failure report of the days in ``runs`` to ``report_path`` and return those days from there.

    A day is replaced in one step, and other days stay as they are. Spark evens out the days' files as it
    writes, so a busy day is written by many tasks.
    """
    rows = failure_report_rows(runs, registry, config)
    VersionedTable(spark, report_path, "datestr", rows.schema).publish(rows.hint("rebalance", "datestr"))
    return VersionedTable(spark, report_path, "datestr", rows.schema).rows()


def same_change_flakes(runs: DataFrame, registry: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Registered versions that both passed and failed in one pipeline, that is, on the same change.

    Rows equal in every column are one run that was logged twice, not a rerun. They are told
    apart by a 128-bit fingerprint, so log texts stay where they are. ``unflagged_pipelines``
    counts mixed pipelines without a run flagged unsound.
    """
    passed = F.col("msg.status") == config.passed_status
    flagged = F.coalesce(F.col("msg.test_stability_type") == config.unsound_marker, F.lit(False))
    single = _pipeline_runs(runs, config).select(
        F.col("msg.testcase_uuid").alias("testcase_uuid"), F.col("msg.pipelinerun_uuid").alias("pipeline"),
        passed.alias("passed"), flagged.alias("flagged"), *C.fingerprint(runs)).distinct()
    pipelines = single.groupBy("testcase_uuid", "pipeline").agg(
        F.count(F.lit(1)).alias("runs"), F.bool_or("passed").alias("passed"), F.bool_or(~F.col("passed")).alias("failed"),
        F.bool_or("flagged").alias("flagged")).where(F.col("runs") >= 2)
    mixed = F.col("passed") & F.col("failed")
    tests = pipelines.groupBy("testcase_uuid").agg(
        F.count(F.lit(1)).alias("rerun_pipelines"), count_where(mixed).alias("mixed_pipelines"),
        count_where(mixed & ~F.col("flagged")).alias("unflagged_pipelines")).where(F.col("mixed_pipelines") > 0)
    suites = registered_uuids(registry, None).withColumnRenamed("uuid", "testcase_uuid")
    return tests.join(suites, "testcase_uuid").select(
        "suite", "testcase_uuid", "rerun_pipelines", "mixed_pipelines", "unflagged_pipelines",
        (F.col("mixed_pipelines") / F.col("rerun_pipelines")).alias("mixed_rate"))


def _failed_together(failed: DataFrame) -> DataFrame:
    """``(testcase_a, testcase_b, both_failed)`` from ``failed(pipeline, testcase_uuid)``.

    A pipeline with many failed tests is split into blocks of about :data:`PAIRED_TESTS`; each
    pair of blocks meets under a key of its own, so its pairs are built by many tasks.
    """
    sizes = failed.groupBy("pipeline").agg(F.ceil(F.count(F.lit(1)) / PAIRED_TESTS).cast("int").alias("blocks"), F.count(F.lit(1)).alias("tests"))
    rows = failed.join(sizes.where(F.col("tests") > 1), "pipeline").select(
        "pipeline", "testcase_uuid", F.pmod(F.xxhash64("testcase_uuid"), F.col("blocks")).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    left = rows.select("pipeline", F.col("own").alias("block_a"), F.col("other").alias("block_b"), F.col("testcase_uuid").alias("testcase_a"))
    right = rows.select("pipeline", F.col("other").alias("block_a"), F.col("own").alias("block_b"), F.col("testcase_uuid").alias("testcase_b"))
    return left.join(right, ["pipeline", "block_a", "block_b"]).where(F.col("testcase_a") < F.col("testcase_b")).groupBy(
        "testcase_a", "testcase_b").agg(F.count(F.lit(1)).alias("both_failed"))


def tests_failing_together(runs: DataFrame, registry: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of registered versions that failed in one pipeline at least once, with their ``lift``.

    ``lift`` compares the pipelines in which both failed with what chance would give, over the
    pipelines that ran both; above 1 they fail together more often than by chance. Pairs come
    from failures only. The pipelines that ran both are then looked up for those pairs alone,
    starting from the test with fewer pipelines, so a test that runs everywhere costs nothing extra.
    """
    checkpoint_folder(runs.sparkSession)
    outcomes = _pipeline_runs(runs, config).groupBy(
        F.col("msg.testcase_uuid").alias("testcase_uuid"), F.col("msg.pipelinerun_uuid").alias("pipeline")
    ).agg(F.bool_or(F.col("msg.status") != config.passed_status).alias("failed"))
    uuids = registry.select(F.col("uuid").alias("testcase_uuid")).distinct()
    outcomes = outcomes.join(uuids, "testcase_uuid", "left_semi").checkpoint(eager=True)
    pairs = _failed_together(outcomes.where("failed").select("pipeline", "testcase_uuid"))
    volume = outcomes.groupBy("testcase_uuid").agg(F.count(F.lit(1)).alias("pipelines"))
    for side in ("a", "b"):
        pairs = pairs.join(volume.select(F.col("testcase_uuid").alias(f"testcase_{side}"), F.col("pipelines").alias(f"pipelines_{side}")), f"testcase_{side}")
    first = F.col("pipelines_a") <= F.col("pipelines_b")
    pairs = pairs.select("testcase_a", "testcase_b", "both_failed", first.alias("a_is_rarer"),
                         F.when(first, F.col("testcase_a")).otherwise(F.col("testcase_b")).alias("rarer"),
                         F.when(first, F.col("testcase_b")).otherwise(F.col("testcase_a")).alias("usual"))
    rarer = outcomes.select(F.col("testcase_uuid").alias("rarer"), "pipeline", F.col("failed").alias("rarer_failed"))
    usual = outcomes.select(F.col("testcase_uuid").alias("usual"), "pipeline", F.col("failed").alias("usual_failed"))
    together = pairs.join(rarer, "rarer").join(usual, ["usual", "pipeline"]).groupBy("testcase_a", "testcase_b", "both_failed", "a_is_rarer").agg(
        F.count(F.lit(1)).alias("ran_together"), count_where(F.col("rarer_failed")).alias("rarer_failed"),
        count_where(F.col("usual_failed")).alias("usual_failed"))
    failed_a = F.when(F.col("a_is_rarer"), F.col("rarer_failed")).otherwise(F.col("usual_failed"))
    failed_b = F.when(F.col("a_is_rarer"), F.col("usual_failed")).otherwise(F.col("rarer_failed"))
    counts = together.select("testcase_a", "testcase_b", "ran_together", failed_a.alias("failed_a"), failed_b.alias("failed_b"), "both_failed")
    return counts.withColumn("lift", F.col("both_failed").cast("double") * F.col("ran_together") / (F.col("failed_a").cast("double") * F.col("failed_b")))
