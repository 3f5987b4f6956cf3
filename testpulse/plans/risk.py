"""Which registered test versions are likely to be flagged unsound next week.

Weekly features per test version come from its gated runs: volume, failure share, unsound
share, mean reported reliability, and the same shares one week earlier. The label of a week
is whether the version had an unsound run in the following week. A logistic regression from
Spark ML is fitted on every week whose next week is known and then scores each registered
version on the newest week. Features are aggregates per (version, week), so the training
table grows with versions times weeks, never with raw runs.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from testpulse.config import DEFAULT_CONFIG, Config
from testpulse.functions import columns as C
from testpulse.operators.aggregates import count_where
from testpulse.operators.joins import registered_uuids
from testpulse.session import checkpoint_folder

FEATURES = [
    "runs",
    "fail_share",
    "unsound_share",
    "mean_reliability",
    "missing_reliability_share",
    "prev_unsound_share",
    "prev_fail_share",
    "had_runs_before",
]


def weekly_features(runs: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per ``(testcase_uuid, week_start)`` of gated runs in a final status: features and the
    unsound flag of that week. Weeks start on Monday and follow the run's execution time.
    """
    counted = runs.where(
        (F.col("msg.runner") == config.runner)
        & F.col("msg.status").isin(*config.final_statuses)
        & F.col("msg.testcase_uuid").isNotNull()
        & (F.col("msg.testcase_uuid") != "")
        & F.col("ts").isNotNull()
    )
    unsound = F.col("msg.test_stability_type") == config.unsound_marker
    weekly = counted.groupBy(
        F.col("msg.testcase_uuid").alias("testcase_uuid"), C.week_start(F.to_date("ts")).alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        count_where(F.col("msg.status").isin(*config.failed_statuses)).alias("_failed"),
        count_where(unsound).alias("_unsound"),
        F.avg("msg.reliability_pct").alias("_mean_pct"),
        count_where(F.col("msg.reliability_pct").isNull()).alias("_missing_pct"),
    )
    w = Window.partitionBy("testcase_uuid").orderBy("week_start")
    out = weekly.select(
        "testcase_uuid",
        "week_start",
        F.col("runs").cast("double").alias("runs"),
        (F.col("_failed") / F.col("runs")).alias("fail_share"),
        (F.col("_unsound") / F.col("runs")).alias("unsound_share"),
        (F.coalesce(F.col("_mean_pct"), F.lit(100.0)) / 100.0).alias("mean_reliability"),
        (F.col("_missing_pct") / F.col("runs")).alias("missing_reliability_share"),
        (F.col("_unsound") > 0).alias("unsound_this_week"),
    )
    prev = F.lag("week_start").over(w)
    is_prev_week = prev == F.date_sub(F.col("week_start"), 7)
    return out.select(
        "*",
        F.when(is_prev_week, F.lag("unsound_share").over(w)).otherwise(0.0).alias("prev_unsound_share"),
        F.when(is_prev_week, F.lag("fail_share").over(w)).otherwise(0.0).alias("prev_fail_share"),
        F.when(prev.isNotNull(), 1.0).otherwise(0.0).alias("had_runs_before"),
    )


def labelled_weeks(features: DataFrame, last_week: date | None = None) -> DataFrame:
    """Feature weeks with ``label`` = 1.0 when the version had an unsound run the next week.

    Only weeks whose next week ends before ``last_week`` (by default the newest, possibly
    partial, week in the data) are labelled, so every label sees a whole week; a version
    without runs next week counts as not flagged.
    """
    if last_week is None:
        last_week = newest_week(features)
    nxt = features.where(F.col("unsound_this_week")).select(
        "testcase_uuid", F.date_sub(F.col("week_start"), 7).alias("week_start"), F.lit(1.0).alias("label")
    )
    weeks = features.where(F.col("week_start") < F.lit(last_week - timedelta(days=7)))
    return weeks.join(nxt, ["testcase_uuid", "week_start"], "left").fillna(0.0, subset=["label"])


def newest_week(features: DataFrame) -> date:
    """The newest week in the feature table (one scalar aggregate)."""
    return features.agg(F.max("week_start")).first()[0]


def last_whole_week(as_of: date) -> date:
    """The Monday of the last week whose Sunday is not after ``as_of``."""
    tomorrow = as_of + timedelta(days=1)
    return tomorrow - timedelta(days=tomorrow.weekday() + 7)


def fit_unsound_model(training: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the feature assembler and a logistic regression on labelled weeks."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[assembler, lr]).fit(training)


def area_under_roc(model: PipelineModel, labelled: DataFrame) -> float:
    """Area under the ROC curve of ``model`` on labelled weeks (held-out evaluation)."""
    scored = model.transform(labelled)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def unsound_risk_scores(
    runs: DataFrame, registry: DataFrame, as_of: date, config: Config = DEFAULT_CONFIG, threshold: float = 0.5
) -> DataFrame:
    """Score every registered version on the last whole week that ended by ``as_of``, for the week after it.

    Runs of later weeks are left out, whatever their time says.

    Output per ``(suite, testcase_uuid)``: the scored week, its run count and unsound share,
    ``risk`` (model probability of an unsound run next week), ``flagged`` (risk at or above
    ``threshold``) and ``risk_rank`` within the suite. Versions without runs that week are
    scored on zero activity. The weekly feature table is computed once and kept as a
    reliable checkpoint, since fitting and scoring both read it.
    """
    checkpoint_folder(runs.sparkSession)
    week = last_whole_week(as_of)
    features = weekly_features(runs, config).where(F.col("week_start") <= F.lit(week)).checkpoint(eager=True)
    model = fit_unsound_model(labelled_weeks(features, week + timedelta(days=7)))
    regs = registered_uuids(registry, None).withColumnRenamed("uuid", "testcase_uuid")
    current = regs.withColumn("week_start", F.lit(week))
    latest = current.join(features, ["testcase_uuid", "week_start"], "left")
    defaults = {f: 0.0 for f in FEATURES}
    defaults["mean_reliability"] = 1.0
    latest = latest.fillna(defaults)
    scored = model.transform(latest).select(
        "suite",
        "testcase_uuid",
        "week_start",
        F.col("runs").cast("long").alias("runs"),
        F.round("unsound_share", 4).alias("unsound_share"),
        F.round(vector_to_array("probability")[1], 6).alias("risk"),
    )
    scored = scored.withColumn("flagged", F.col("risk") >= threshold)
    w = Window.partitionBy("suite").orderBy(F.col("risk").desc(), F.col("testcase_uuid"))
    return scored.withColumn("risk_rank", F.row_number().over(w))
