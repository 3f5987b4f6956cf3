"""The unsound-risk model beats chance on weeks it was not trained on."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from testpulse.plans import risk
from testpulse.sources.tables import TableSource
from tests.builders import run, runs_df
from tests.conftest import data_dir


def test_held_out_weeks_rank_flagged_versions_first(spark):
    runs = TableSource(spark, data_dir("sf0.01")).test_runs()
    features = risk.weekly_features(runs)
    labelled = risk.labelled_weeks(features).cache()
    last = labelled.agg(F.max("week_start")).first()[0]
    cutoff = last - timedelta(days=14)
    train = labelled.where(F.col("week_start") < F.lit(cutoff))
    held_out = labelled.where(F.col("week_start") >= F.lit(cutoff))
    assert held_out.where(F.col("label") == 1.0).count() > 0
    model = risk.fit_unsound_model(train)
    assert risk.area_under_roc(model, held_out) > 0.7


def test_every_registered_version_is_scored_once(spark):
    t = TableSource(spark, data_dir("sf0.01"))
    scores = risk.unsound_risk_scores(t.test_runs(), t.registry(), date(2025, 6, 30))
    assert {r.week_start for r in scores.select("week_start").distinct().collect()} == {date(2025, 6, 23)}
    late = t.test_runs().unionByName(runs_df(spark, [run("2025-06-29", "u1", ts=datetime(2031, 1, 1))]))
    again = risk.unsound_risk_scores(late, t.registry(), date(2025, 6, 30))
    assert scores.select("testcase_uuid", "runs").exceptAll(again.select("testcase_uuid", "runs")).count() == 0
    pairs = t.registry().select("suite", "uuid").distinct().count()
    assert scores.count() == pairs
    assert scores.select("suite", "testcase_uuid").distinct().count() == pairs
    assert scores.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_last_whole_week_ends_by_the_day():
    assert [risk.last_whole_week(date(2025, 6, d)) for d in (28, 29, 30)] == [date(2025, 6, 16), date(2025, 6, 23), date(2025, 6, 23)]
