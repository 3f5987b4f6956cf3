"""Day loaders: typed flat output, quarantine of bad days, day-level rewrites."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from testpulse.sources import loaders
from testpulse.sources.tables import TableSource
from tests.builders import probe, probes_df, run, runs_df
from tests.conftest import data_dir


def test_load_test_runs_keeps_every_row_and_quarantines_bad_days(spark, scratch_dir):
    rows = [run("2025-06-01", "u1"), run("2025-06-01", "u1"), run("2025-06-02", "", status=None),
            run("2025-6-3", "u2", ts=datetime(2025, 6, 3)), run("junk", "u3", ts=datetime(2025, 6, 3))]
    src = os.path.join(scratch_dir, "src")
    runs_df(spark, rows).write.parquet(src)
    out = loaders.load_test_runs(spark, src, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q"))
    assert out.count() == 3
    per_day = {r.day: r["count"] for r in out.groupBy("day").count().collect()}
    assert per_day == {date(2025, 6, 1): 2, date(2025, 6, 2): 1}
    assert spark.read.parquet(os.path.join(scratch_dir, "q")).count() == 2
    assert out.columns[:3] == ["day", "datestr", "ts"]
    assert dict(out.dtypes)["service_routing_health_level"] == "int"


def test_rewriting_a_day_replaces_only_that_day(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    first = os.path.join(scratch_dir, "a")
    runs_df(spark, [run("2025-06-01", "u1"), run("2025-06-02", "u1")]).write.parquet(first)
    loaders.load_test_runs(spark, first, table, os.path.join(scratch_dir, "qa"))
    second = os.path.join(scratch_dir, "b")
    runs_df(spark, [run("2025-06-02", "u2"), run("2025-06-02", "u3")]).write.parquet(second)
    out = loaders.load_test_runs(spark, second, table, os.path.join(scratch_dir, "qb"))
    got = sorted((r.datestr, r.testcase_uuid) for r in out.collect())
    assert got == [("2025-06-01", "u1"), ("2025-06-02", "u2"), ("2025-06-02", "u3")]


def test_load_probe_results_flags_and_parent(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    probes_df(spark, [probe("2025-06-01", "test://a/b/v", "TRUE", ""), probe("2025-06-01", None, "true", None)]
              ).write.parquet(src)
    out = loaders.load_probe_results(spark, src, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q"))
    got = sorted(((r.test_uri, r.city_key, r.passed) for r in out.collect()), key=str)
    assert got == [("test://a/b", "unknown", False), (None, "unknown", True)]


def test_load_counts_match_input_per_day(spark, scratch_dir):
    t = TableSource(spark, data_dir("odd"))
    out = loaders.load_test_runs(spark, t.path("test_runs"), os.path.join(scratch_dir, "t"),
                                 os.path.join(scratch_dir, "q"))
    want = {r.datestr: r["count"] for r in t.test_runs().groupBy("datestr").count().collect()}
    got = {r.datestr: r["count"] for r in out.groupBy("datestr").count().collect()}
    assert got == want
    assert out.where(F.col("day").isNull()).count() == 0


def test_quarantine_keeps_the_rows_of_every_source(spark, scratch_dir):
    table, bad = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    for name in ("a", "b"):
        runs_df(spark, [run("junk", name, ts=datetime(2025, 6, 3)), run("2025-06-01", name)]).write.parquet(f"{scratch_dir}/{name}")
    for name in ("a", "b", "a"):
        loaders.load_test_runs(spark, f"{scratch_dir}/{name}", table, bad)
    assert sorted(r.msg.testcase_uuid for r in spark.read.parquet(bad).collect()) == ["a", "b"]
