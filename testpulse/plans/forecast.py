"""How likely each test is to fail in a pipeline, so that the likeliest failures run first.

A test's own failure rate says most, but young tests have few runs. Their rates are drawn towards the
overall rate as if every test had a few average runs already. The services that a pipeline changes then
raise or lower the odds, by how many more failures than expected their earlier pipelines had.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.operators import filters as flt
from testpulse.operators.aggregates import count_where

# Average runs that every test starts with, and expected failures that every service starts with.
PRIOR_RUNS = 5
PRIOR_FAILURES = 50


def _exact(value: Column) -> Column:
    """A decimal, whose sums don't depend on the order of the rows."""
    return value.cast("decimal(24,12)")


def _outcomes(runs: DataFrame, first_day: date, config: Config) -> DataFrame:
    """Runs and failures before ``first_day`` per test version and pipeline, and whether it runs from then on."""
    counted = flt.require_keys(flt.counted_runs(runs, config), ["msg.testcase_uuid", "msg.pipelinerun_uuid"], non_empty=True)
    old = F.col("datestr") < first_day.isoformat()
    return counted.groupBy(F.col("msg.testcase_uuid").alias("testcase_uuid"), F.col("msg.pipelinerun_uuid").alias("pipelinerun_uuid")).agg(
        count_where(old).alias("runs"), count_where(old & (F.col("msg.status") != config.passed_status)).alias("failures"),
        F.bool_or(~old).alias("is_new"))


def service_factors(outcomes: DataFrame, chances: DataFrame, services: DataFrame) -> DataFrame:
    """``(pipelinerun_uuid, factor)``: how the changed services of a pipeline move the odds of a failure."""
    expected = outcomes.where("runs > 0").join(chances, "testcase_uuid").groupBy("pipelinerun_uuid").agg(
        F.sum("failures").alias("failures"), F.sum(F.col("runs") * _exact(F.col("chance"))).alias("expected"))
    by_service = expected.join(services, "pipelinerun_uuid").groupBy("service").agg(
        ((F.sum("failures") + PRIOR_FAILURES) / (F.sum("expected").cast("double") + PRIOR_FAILURES)).alias("factor"))
    return services.join(by_service, "service").groupBy("pipelinerun_uuid").agg(
        F.exp(F.avg(_exact(F.ln("factor"))).cast("double")).alias("factor"))


def run_failure_forecast(runs: DataFrame, pipelines: DataFrame, first_day: date, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Chance of failure and place in the run order of every test version in each pipeline from ``first_day`` on.

    It rests on runs before ``first_day`` and on changed services only. Pipelines without a change
    event, and tests without earlier runs, are scored by what is known of the rest.
    """
    outcomes = _outcomes(runs, first_day, config)
    history = outcomes.groupBy("testcase_uuid").agg(F.sum("runs").alias("runs"), F.sum("failures").alias("failures"))
    overall = history.agg(F.sum("failures"), F.sum("runs")).first()
    usual = overall[0] / overall[1] if overall[1] else 0.5
    chances = history.select("testcase_uuid", ((F.col("failures") + PRIOR_RUNS * usual) / (F.col("runs") + PRIOR_RUNS)).alias("chance"))
    services = pipelines.select(F.col("msg.pipelinerun.uuid").alias("pipelinerun_uuid"),
                                F.explode("msg.pipelinerun.changeScope.services").alias("service")).where("service is not null").distinct()
    factors = service_factors(outcomes, chances, services)
    odds = F.col("chance") / (1 - F.col("chance")) * F.coalesce("factor", F.lit(1.0))
    scored = outcomes.where("is_new").join(chances, "testcase_uuid").join(factors, "pipelinerun_uuid", "left").select(
        "pipelinerun_uuid", "testcase_uuid", F.when(F.col("chance") < 1, F.round(odds / (1 + odds), 9)).otherwise(1.0).alias("failure_chance"))
    order = Window.partitionBy("pipelinerun_uuid").orderBy(F.col("failure_chance").desc(), "testcase_uuid")
    return scored.withColumn("run_order", F.row_number().over(order))
