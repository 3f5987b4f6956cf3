"""Column expressions on hand-picked values, including the awkward ones."""

from __future__ import annotations

import random
from datetime import date

from pyspark.sql import functions as F

from testpulse.functions import columns as C


def one(spark, expr, *values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_percent_rounds_exact_binary_half_even(spark):
    df = spark.createDataFrame([(1, 32), (1, 4000), (3, 4000), (238, 250), (0, 0), (5, 5)], "p long, t long")
    got = [r[0] for r in df.select(C.percent("p", "t")).collect()]
    assert got == [3.12, 0.03, 0.07, 95.2, 0.0, 100.0]


def test_percent_matches_python_round_on_many_ratios(spark):
    rng = random.Random(7)
    pairs = [(p, t) for t in range(1, 120) for p in range(t + 1)]
    pairs += [(rng.randint(0, 10**6), 10**6 + rng.randint(0, 10**6)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "p long, t long")
    for p, t, got in df.select("p", "t", C.percent("p", "t")).collect():
        assert got == round(p / t * 100, 2), (p, t)


def test_whole_percent_rounds_ratio_half_up_before_scaling(spark):
    df = spark.createDataFrame([(238, 250), (57, 100), (1, 8), (0, 3)], "p long, t long")
    got = [r[0] for r in df.select(C.whole_percent("p", "t")).collect()]
    assert got == [95.0, 57.0, 13.0, 0.0]


def test_bucket_edges(spark):
    got = one(spark, C.reliability_bucket("v"), 95.01, 95.0, 90.0, 89.99, 80.0, 79.99, schema="v double")
    assert got == [">95%", "90-95%", "90-95%", "80-90%", "80-90%", "<80%"]


def test_parent_uri(spark):
    got = one(spark, C.parent_uri("v"), "test://a/b/c", "test://a/b/", "abc", None, "/x", "a/b\nc")
    assert got == ["test://a/b", "test://a/b/", "abc", None, "", "a"]


def test_leaf_name(spark):
    assert one(spark, C.leaf_name("v"), "test://a/b/c", "test://a/b/", "abc") == ["c", "", "abc"]


def test_probe_pass_only_on_exact_true(spark):
    assert one(spark, C.is_pass("v", "true"), "true", "TRUE", "false", None) == [True, False, False, False]


def test_city_or_unknown(spark):
    assert one(spark, C.city_or_unknown("v"), None, "", "Zürich", "ZÜRICH") == ["unknown", "unknown", "Zürich", "ZÜRICH"]


def test_failed_actions_keep_repeats_and_merge_names(spark):
    # Scope text made up for the test: status and step URI per entry.
    scopes = "FAIL\x03test://a/x\x02FAIL\x03test://b/x\x02PASS\x03test://a/y\x02FAIL\x03hook://z\x02FAIL\x03test://c/\x02FAIL\x03test://d/é"
    assert one(spark, C.failed_actions("v"), scopes) == [["x", "x", "", "é"]]
    assert one(spark, C.failed_actions("v"), None, "") == [None, []]


def test_stability_words(spark):
    values = [None, "", "A_UNSOUND", "A_UNSTABLE", "A_NEW", "PLAIN"]
    assert one(spark, C.stability_label("v"), *values) == ["-", "-", "UNSOUND", "STABLE", "NEW", "PLAIN"]
    assert one(spark, C.stability_suffix("v"), *values) == ["-", "-", "UNSOUND", "UNSTABLE", "NEW", "PLAIN"]


def test_link_encoding(spark):
    got = one(spark, C.url_path_encode("v"), "test://a b/c~*", "x+y/é", "a_b.c-d")
    assert got == ["test%3A//a%20b/c~%2A", "x%2By/%C3%A9", "a_b.c-d"]
    link = one(spark, C.detail_link("v", "https://h.example/?u=", lower=True), "Test://A B")
    assert link == ["https://h.example/?u=test%3A//a%20b"]


def test_severity_and_band(spark):
    assert one(spark, C.severity("v"), ">95%", "90-95%", "80-90%", "<80%", None) == [
        "success", "info", "warning", "danger", "danger"]
    assert one(spark, C.reliability_band("v"), 79.99, 80.0, 89.99, 90.0, schema="v double") == [
        "down", "flat", "flat", "up"]


def test_week_start_is_monday(spark):
    days = [date(2025, 6, 23), date(2025, 6, 29), date(2025, 6, 30), date(2025, 6, 1)]
    got = one(spark, C.week_start("v"), *days, schema="v date")
    assert got == [date(2025, 6, 23), date(2025, 6, 23), date(2025, 6, 30), date(2025, 5, 26)]


def test_event_day_rejects_malformed_text(spark):
    got = one(spark, C.event_day("v"), "2025-06-05", "2025-6-5", "2025-13-01", "junk", None)
    assert got == [date(2025, 6, 5), None, None, None, None]


def test_labels_text(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(C.labels_text("v")).collect()] == ["a,b", "", None]
    got = [r[0] for r in df.select(C.has_excluded_label("v")).collect()]
    assert got == [False, False, None]
    blocked = spark.createDataFrame([(["Blocked"],), (["x-offboarded"],), (["blocked"],)], "v array<string>")
    assert [r[0] for r in blocked.select(C.has_excluded_label(F.col("v"))).collect()] == [True, True, False]
