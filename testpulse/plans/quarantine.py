"""Which flaky tests to take out of the gate so that the most blocked pipelines get through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.operators import filters as flt
from testpulse.session import checkpoint_folder

PICKS = "pick int, testcase_uuid string, freed bigint, still_blocked bigint"


def blocking_tests(runs: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """``(pipeline, testcase_uuid)`` of every test version that ran in a pipeline and never passed there."""
    counted = flt.require_keys(flt.counted_runs(runs, config), ["msg.testcase_uuid", "msg.pipelinerun_uuid"], non_empty=True)
    return counted.groupBy(F.col("msg.pipelinerun_uuid").alias("pipeline"), F.col("msg.testcase_uuid").alias("testcase_uuid")).agg(
        F.bool_or(F.col("msg.status") == config.passed_status).alias("passed")).where(~F.col("passed")).drop("passed")


def quarantine_plan(runs: DataFrame, size: int = 20, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """At most ``size`` flaky tests in the order in which to take them out of the gate.

    Each pick frees the most pipelines that no other unpicked test blocks. Flaky tests are those with a
    run flagged unsound. A pipeline matters only if all its blockers are flaky and no more than ``size``;
    such pipelines are counted by their set of blockers, and every pick is one aggregate over those sets.
    """
    checkpoint_folder(runs.sparkSession)
    keyed = flt.require_keys(flt.counted_runs(runs, config), ["msg.testcase_uuid", "msg.pipelinerun_uuid"], non_empty=True)
    flaky = flt.unsound_runs(keyed, config).select(F.col("msg.testcase_uuid").alias("testcase_uuid"), F.lit(True).alias("flaky")).distinct()
    blocking = blocking_tests(runs, config).join(flaky, "testcase_uuid", "left").checkpoint(eager=True)
    pipelines = blocking.groupBy("pipeline").agg(F.count("flaky").alias("flaky"), F.count(F.lit(1)).alias("tests"))
    freeable = pipelines.where((F.col("flaky") == F.col("tests")) & (F.col("tests") <= size)).select("pipeline")
    sets = blocking.join(freeable, "pipeline", "left_semi").groupBy("pipeline").agg(F.array_sort(F.collect_list("testcase_uuid")).alias("blockers")).groupBy(
        "blockers").agg(F.count(F.lit(1)).alias("pipelines")).checkpoint(eager=True)
    still_blocked = pipelines.count()
    picked: list[tuple[int, str, int, int]] = []
    while len(picked) < size:
        left = F.array_except("blockers", F.array(*(F.lit(p[1]) for p in picked)).cast("array<string>"))
        best = sets.select(left.alias("left"), "pipelines").where(F.size("left") == 1).groupBy(F.col("left")[0].alias("test")).agg(
            F.sum("pipelines").alias("freed")).orderBy(F.desc("freed"), "test").first()
        if best is None:
            break
        still_blocked -= best.freed
        picked.append((len(picked) + 1, best.test, best.freed, still_blocked))
    return runs.sparkSession.createDataFrame(picked, PICKS)
