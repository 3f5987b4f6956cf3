"""Report rules on small hand-built tables: bounds, windows, ties, empty inputs, odd rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from testpulse.plans import catalog, reports
from testpulse.operators.aggregates import bucket_summary
from tests.builders import (
    case,
    cases_df,
    issue,
    pipeline_event,
    pipelines_df,
    probe,
    probes_df,
    registry_df,
    run,
    runs_df,
    tracker_dfs,
)

SUITE = "suite-a"
T0 = datetime(2025, 1, 1)


def reg(spark, *pairs):
    return registry_df(spark, [(SUITE, uri, uuid, T0) for uri, uuid in pairs])


def test_run_range_includes_both_ends_and_counts_repeats(spark):
    rows = [
        run("2025-06-19", "u1"),
        run("2025-06-20", "u1"),
        run("2025-06-20", "u1"),
        run("2025-06-30", "u1", status="soft_fail"),
        run("2025-07-01", "u1"),
        run("2025-06-25", "u1", status="skipped"),
        run("2025-06-25", "u1", runner="Gate"),
        run("2025-06-25", "u1", status="PASSED"),
        run("2025-06-25", "u2"),
    ]
    out = reports.run_reliability(runs_df(spark, rows), reg(spark, ("test://s/one", "u1")), SUITE,
                                  date(2025, 6, 20), date(2025, 6, 30)).collect()
    assert [(r.testcase_uuid, r.passed, r.total, r.pass_rate, r.reliability_bucket, r.position) for r in out] == [
        ("u1", 2, 3, 66.67, "<80%", 1)
    ]


def test_registry_repeats_do_not_multiply_and_newest_row_names_the_uri(spark):
    rows = [run("2025-06-21", "u1")]
    registry = registry_df(spark, [
        (SUITE, "test://s/old", "u1", datetime(2025, 1, 1)),
        (SUITE, "test://s/new", "u1", datetime(2025, 3, 1)),
        (SUITE, "test://s/new", "u1", datetime(2025, 3, 1)),
        (SUITE, "test://s/zzz", "u1", None),
        ("other", "test://o/x", "u1", datetime(2026, 1, 1)),
    ])
    out = reports.run_reliability(runs_df(spark, rows), registry, SUITE, date(2025, 6, 20), date(2025, 6, 30)).collect()
    assert [(r.test_uri, r.total) for r in out] == [("test://s/new", 1)]


def test_first_run_attributes_do_not_depend_on_row_order(spark):
    rows = [
        run("2025-06-22", "u1", ts=datetime(2025, 6, 22, 1), stdout="log://b", tenancy="t2"),
        run("2025-06-21", "u1", ts=datetime(2025, 6, 21, 5), stdout="log://a", tenancy="t1", stability=None),
        run("2025-06-21", "u1", ts=datetime(2025, 6, 21, 9), stdout="log://c", tenancy="t3"),
    ]
    results = set()
    for order in (rows, rows[::-1], rows[1:] + rows[:1]):
        df = runs_df(spark, order).repartition(3)
        r = reports.run_reliability(df, reg(spark, ("test://s/one", "u1")), SUITE, date(2025, 6, 20),
                                    date(2025, 6, 30)).collect()[0]
        results.add((r.stdout_uri, r.tenancy, r.test_stability_type))
    assert results == {("log://a", "t1", None)}


def test_empty_registry_gives_typed_empty_report_and_four_zero_buckets(spark):
    rows = [run("2025-06-21", "u1")]
    empty = registry_df(spark, [])
    report = reports.run_reliability(runs_df(spark, rows), empty, SUITE, date(2025, 6, 20), date(2025, 6, 30))
    assert report.count() == 0
    assert "pass_rate" in report.columns
    buckets = [tuple(r) for r in bucket_summary(report).orderBy("position").collect()]
    assert buckets == [(">95%", 0, 0.0, 1), ("90-95%", 0, 0.0, 2), ("80-90%", 0, 0.0, 3), ("<80%", 0, 0.0, 4)]


def test_bucket_summary_counts_sum_to_tests(spark):
    rows = [run("2025-06-21", f"u{i}", status="passed" if i % 3 else "soft_fail") for i in range(10)]
    registry = reg(spark, *[(f"test://s/{i}", f"u{i}") for i in range(10)])
    report = reports.run_reliability(runs_df(spark, rows), registry, SUITE, date(2025, 6, 20), date(2025, 6, 30))
    b = {r.range: (r["count"], r.percent) for r in bucket_summary(report).collect()}
    assert b == {">95%": (6, 60.0), "90-95%": (0, 0.0), "80-90%": (0, 0.0), "<80%": (4, 40.0)}


def test_bad_arguments_raise(spark):
    runs = runs_df(spark, [run("2025-06-21", "u1")])
    registry = reg(spark, ("test://s/one", "u1"))
    with pytest.raises(ValueError):
        reports.run_reliability(runs, registry, SUITE, date(2025, 6, 30), date(2025, 6, 20))
    with pytest.raises(ValueError):
        reports.unsound_tests(runs, registry, SUITE, 0, date(2025, 6, 30))
    with pytest.raises(ValueError):
        reports.failing_tests(runs, registry, SUITE, -1, date(2025, 6, 30))


def test_lookback_edge_day_is_in_unsound_and_failing_reports(spark):
    unsound = "TEST_STABILITY_TYPE_UNSOUND"
    rows = [
        run("2025-06-23", "u1", status="soft_fail", stability=unsound, pct=50.0),
        run("2025-06-22", "u2", status="soft_fail", stability=unsound, pct=50.0),
        run("2025-07-01", "u3", status="soft_fail", stability=unsound, pct=50.0),
    ]
    registry = reg(spark, ("test://s/1", "u1"), ("test://s/2", "u2"), ("test://s/3", "u3"))
    df = runs_df(spark, rows)
    u = reports.unsound_tests(df, registry, SUITE, 7, date(2025, 6, 30))
    f = reports.failing_tests(df, registry, SUITE, 7, date(2025, 6, 30))
    assert [r.testcase_uuid for r in u.collect()] == ["u1"]
    assert [r.testcase_uuid for r in f.collect()] == ["u1"]


def test_unsound_mean_ignores_nulls_and_is_zero_when_all_null(spark):
    unsound = "TEST_STABILITY_TYPE_UNSOUND"
    rows = [
        run("2025-06-25", "u1", stability=unsound, pct=None),
        run("2025-06-25", "u1", stability=unsound, pct=None),
        run("2025-06-25", "u2", stability=unsound, pct=80.25),
        run("2025-06-26", "u2", stability=unsound, pct=None),
        run("2025-06-26", "u2", stability=unsound, pct=99.75),
        run("2025-06-26", "u2", stability="TEST_STABILITY_TYPE_STABLE", pct=0.0),
    ]
    registry = reg(spark, ("test://s/1", "u1"), ("test://s/2", "u2"))
    out = reports.unsound_tests(runs_df(spark, rows), registry, SUITE, 7, date(2025, 6, 30)).collect()
    assert [(r.testcase_uuid, r.avg_reliability, r.reliability_bucket, r.position) for r in out] == [
        ("u1", 0.0, "<80%", 1),
        ("u2", 90.0, "90-95%", 2),
    ]


def test_failing_tests_newest_failure_and_actions(spark):
    # Scope text made up for the test.
    s1 = "FAIL\x03test://a/x\x02FAIL\x03test://b/x\x02PASS\x03test://a/y\x02FAIL\x03hook://z"
    rows = [
        run("2025-06-25", "u1", status="soft_fail", scopes=s1, ts=datetime(2025, 6, 25, 1), stdout="log://1"),
        run("2025-06-26", "u1", status="execution_failed", scopes=None, ts=datetime(2025, 6, 26, 1),
            stdout="log://2", stderr="log://2e"),
        run("2025-06-26", "u2", status="execution_failed", scopes=None),
        run("2025-06-26", "", status="execution_failed", scopes=s1),
        run("2025-06-26", None, status="execution_failed", scopes=s1),
    ]
    registry = reg(spark, ("test://s/1", "u1"), ("test://s/2", "u2"), ("test://s/e", ""))
    out = {r.testcase_uuid: r for r in reports.failing_tests(runs_df(spark, rows), registry, SUITE, 7,
                                                             date(2025, 6, 30)).collect()}
    assert set(out) == {"u1", "u2"}
    u1 = out["u1"]
    assert (u1.failed_count, u1.status, u1.stdout_uri, u1.stderr_uri, u1.position) == (
        2, "execution_failed", "log://2", "log://2e", 1)
    assert [(a.action, a["count"]) for a in u1.failed_actions] == [("x", 2)]
    assert out["u2"].failed_actions == [] and out["u2"].failed_count == 1


def test_probe_pass_only_on_true_and_cities_fold(spark):
    rows = [
        probe("2025-06-21", "test://s/one/v1", "true", "Avalon"),
        probe("2025-06-21", "test://s/one/v1", "TRUE", None),
        probe("2025-06-22", "test://s/one/v2", "false", ""),
        probe("2025-06-22", "test://s/one/v2", None, "Avalon"),
        probe("2025-06-22", "test://s/one/", "true", "Avalon"),
        probe("2025-06-22", "TEST://S/ONE/v3", "false", "Avalon"),
        probe("2025-06-22", None, "false", "Avalon"),
    ]
    registry = reg(spark, ("test://s/one", "u1"))
    out = reports.probe_reliability(probes_df(spark, rows), registry, SUITE, date(2025, 6, 20),
                                    date(2025, 6, 30)).collect()
    assert [(r.test_uri, r.passed_count, r.total_count, r.pass_rate, r.failing_cities, r.probe_uri) for r in out] == [
        ("test://s/one", 1, 4, 25.0, 2, "test://s/one/v2")
    ]
    cities = reports.probe_city_failures(probes_df(spark, rows), registry, SUITE, date(2025, 6, 20),
                                         date(2025, 6, 30)).collect()
    assert sorted((r.city, r.failed_count, r.total_count, r.city_rank) for r in cities) == [
        ("Avalon", 1, 2, 2), ("unknown", 2, 2, 1)]


def test_latest_run_rule_reports_only_tests_still_unsound(spark):
    unsound = "TEST_STABILITY_TYPE_UNSOUND"
    rows = [
        run("2025-06-25", "u1", stability=unsound, ts=datetime(2025, 6, 25, 1), pct=40.0),
        run("2025-06-26", "u1", stability="TEST_STABILITY_TYPE_STABLE", ts=datetime(2025, 6, 26, 1)),
        run("2025-06-26", "u2", stability=unsound, ts=datetime(2025, 6, 26, 2), pct=None),
        run("2025-06-26", "u2", stability=unsound, ts=datetime(2025, 6, 26, 2), runner="adhoc", pct=50.0),
        run("2025-06-23", "u3", stability=unsound, ts=datetime(2025, 6, 23, 2), pct=10.0),
    ]
    current = cases_df(spark, [case("2025-06-01", u, f"test://s/{u}") for u in ("u1", "u2", "u3")]).select(
        "msg.uuid", "msg.asset_uuid", "msg.uri")
    members = spark.createDataFrame([(f"test://s/{u}",) for u in ("u1", "u2", "u3")], "test_uri string")
    out = reports.currently_unsound(runs_df(spark, rows), current, members, 7, date(2025, 6, 30)).collect()
    assert sorted(((r.uri, r.reliability_pct) for r in out), key=str) == [("test://s/u2", 50.0), ("test://s/u2", None)]


def test_change_scoped_counts_every_combination(spark):
    rows = [
        run("2025-06-21", "u1", pipeline="p1"),
        run("2025-06-21", "u1", pipeline="p2", status="soft_fail"),
        run("2025-06-21", "u1", pipeline="p3"),
        run("2025-06-21", "u1", pipeline="p4"),
        run("2025-06-21", "u1", pipeline="p5"),
    ]
    pipes = pipelines_df(spark, [
        pipeline_event("2025-06-21", "p1", ["svc"]),
        pipeline_event("2025-06-21", "p1", ["svc"]),
        pipeline_event("2025-06-21", "p2", ["svc", "ci-test-only"]),
        pipeline_event("2025-06-21", "p3", ["ci-test-only"]),
        pipeline_event("2025-06-21", "p4", []),
        pipeline_event("2025-06-21", "p5", None),
    ])
    cases = spark.createDataFrame([("u1", "test://s/1"), ("u1", "test://s/1")], "uuid string, uri string")
    out = reports.change_scoped_reliability(runs_df(spark, rows), pipes, cases, date(2025, 6, 20),
                                            date(2025, 6, 30)).collect()
    assert [(r.test_uri, r.passed_count, r.total_count, r.pass_rate) for r in out] == [("test://s/1", 4, 6, 67.0)]


def test_labels_filter_only_in_active_discovery(spark):
    issues = [
        issue(1, status="Open", labels=["suite"]),
        issue(10, labels=["Blocked"]),
        issue(11, labels=["x-offboarded"]),
        issue(12, labels=None),
        issue(13, labels=["blocked"]),
        issue(14, labels=[]),
        issue(15, status="closed"),
        issue(16, project_id=99),
    ]
    fields = [(1, "Epic Name", SUITE)] + [(i, "Test URI", f"test://s/{i}") for i in range(10, 17)]
    fields += [(13, "Test URI", "TEST://S/13 ")]
    links = [(1, i, "epic-story") for i in range(10, 17)] + [(1, 10, "epic-story"), (1, 11, "relates to")]
    tracker = tracker_dfs(spark, issues, fields, links, [(1, "proj")])
    cases = cases_df(spark, [case("2025-06-01", f"v{i}", f"test://s/{i}", updated_on=5) for i in range(10, 17)])
    found = {(r.uuid, r.uri) for r in catalog.discover_tests(tracker, cases, SUITE, date(2025, 6, 30)).collect()}
    assert found == {("v10", "test://s/10"), ("v11", "test://s/11"), ("v12", "test://s/12"),
                     ("v13", "test://s/13"), ("v14", "test://s/14"), ("v15", "test://s/15")}
    active = {r.uri for r in catalog.discover_active_tests(tracker, cases, SUITE, date(2025, 6, 30)).collect()}
    assert active == {"test://s/13", "test://s/14"}
    unresolved = {r.test_uri for r in catalog.unresolved_stories(tracker, cases, SUITE, date(2025, 6, 30)).collect()}
    assert unresolved == {"TEST://S/13 "}


def test_current_versions_keep_same_day_ties_and_horizon(spark):
    rows = [
        case("2025-06-10", "a1", "test://s/a"),
        case("2025-06-10", "a2", "test://s/a"),
        case("2025-06-10", "a2", "test://s/a"),
        case("2025-05-01", "a0", "test://s/a"),
        case("2025-07-02", "a9", "test://s/a"),
        case("2024-07-06", "b1", "test://s/b"),
        case("2024-07-05", "b0", "test://s/b"),
        case("2024-07-05", "c0", "test://s/c"),
        case("2025-06-01", "n1", None),
        case("2025-06-02", "n2", None),
    ]
    out = {(r.uri, r.uuid) for r in catalog.current_test_cases(cases_df(spark, rows), date(2025, 6, 30), 360).collect()}
    assert out == {("test://s/a", "a1"), ("test://s/a", "a2"), ("test://s/b", "b1"), (None, "n2")}


def test_latest_versions_by_update_time_keep_ties_and_skip_null(spark):
    rows = [
        case("2025-06-10", "a1", "test://s/a", updated_on=5),
        case("2025-06-11", "a2", "test://s/a", updated_on=5),
        case("2025-06-11", "a2", "test://s/a", updated_on=5),
        case("2025-06-12", "a3", "test://s/a", updated_on=None),
        case("2025-06-12", "a0", "test://s/a", updated_on=4),
        case("2025-06-12", "c1", "test://s/c", updated_on=None),
    ]
    out = sorted(r.uuid for r in catalog.latest_case_versions(cases_df(spark, rows), date(2025, 6, 30), 600).collect())
    assert out == ["a1", "a2", "a2"]


def test_city_failure_list_orders_by_failures_then_city(spark):
    rows = [
        probe("2025-06-21", "test://s/one/v1", "false", "Bree"),
        probe("2025-06-21", "test://s/one/v1", "false", "Avalon"),
        probe("2025-06-21", "test://s/one/v1", "false", "Bree"),
        probe("2025-06-21", "test://s/one/v1", "true", "Bree"),
        probe("2025-06-21", "test://s/one/v1", "false", None),
        probe("2025-06-21", "test://s/two/v1", "true", "Avalon"),
    ]
    registry = reg(spark, ("test://s/one", "u1"), ("test://s/two", "u2"))
    out = {r.test_uri: r for r in reports.probe_city_failure_lists(
        probes_df(spark, rows), registry, SUITE, date(2025, 6, 20), date(2025, 6, 30)).collect()}
    one = [(c.city, c.failed_count, c.total_count, c.failure_rate) for c in out["test://s/one"].city_failures]
    assert one == [("Bree", 2, 3, 66.67), ("Avalon", 1, 1, 100.0), ("unknown", 1, 1, 100.0)]
    assert out["test://s/one"].total_count == 5
    assert out["test://s/two"].city_failures == []


def test_attach_uri_falls_back_and_resolve_ignores_case(spark):
    from pyspark.sql import functions as F

    from testpulse.operators.joins import attach_uri, resolve_uris

    report = spark.createDataFrame([("u1",), ("u9",)], "testcase_uuid string")
    uri_map = spark.createDataFrame([("u1", "test://s/one")], "uuid string, uri string")
    got = sorted(tuple(r) for r in attach_uri(report, uri_map, "testcase_uuid", F.col("testcase_uuid")).collect())
    assert got == [("u1", "test://s/one"), ("u9", "u9")]
    members = spark.createDataFrame([("TEST://S/One",), ("test://s/none",)], "test_uri string")
    versions = spark.createDataFrame([("v1", "test://s/one"), ("v2", "test://s/ONE")], "uuid string, uri string")
    got = sorted(tuple(r) for r in resolve_uris(members, versions).collect())
    assert got == [("TEST://S/One", "v1"), ("TEST://S/One", "v2")]


def test_suite_alias_and_optional_caps(spark):
    from testpulse.config import Config

    cfg = Config()
    assert cfg.resolve_suite("Checkout") == "suite-checkout"
    assert cfg.resolve_suite("suite-Ledger") == "suite-Ledger"
    assert cfg.resolve_suite("Suite-Ledger") == "Suite-Ledger"
    runs = runs_df(spark, [run("2025-06-21", "u1")])
    registry = registry_df(spark, [("suite-checkout", "test://s/one", "u1", T0)])
    by_alias = reports.run_reliability(runs, registry, "checkout", date(2025, 6, 20), date(2025, 6, 30)).collect()
    assert [r.testcase_uuid for r in by_alias] == ["u1"]
    with pytest.raises(ValueError):
        reports.run_reliability(runs, registry, "checkout", date(2025, 6, 1), date(2025, 6, 30), max_days=10)
    with pytest.raises(ValueError):
        reports.failing_tests(runs, registry, "checkout", 15, date(2025, 6, 30), max_days=14)
    assert reports.failing_tests(runs, registry, "checkout", 14, date(2025, 6, 30), max_days=14).count() == 0


def test_current_failure_streaks(spark):
    rows = [
        run("2025-06-24", "u1", status="soft_fail", ts=datetime(2025, 6, 24, 1)),
        run("2025-06-25", "u1", status="passed", ts=datetime(2025, 6, 25, 1)),
        run("2025-06-26", "u1", status="soft_fail", ts=datetime(2025, 6, 26, 1)),
        run("2025-06-27", "u1", status="execution_failed", ts=datetime(2025, 6, 27, 1)),
        run("2025-06-27", "u1", status="skipped", ts=datetime(2025, 6, 27, 2)),
        run("2025-06-24", "u2", status="soft_fail"),
        run("2025-06-24", "u2", status="soft_fail"),
        run("2025-06-25", "u3", status="soft_fail", ts=datetime(2025, 6, 25, 1)),
        run("2025-06-26", "u3", status="passed", ts=datetime(2025, 6, 26, 1)),
        run("2025-06-26", "u4", status="soft_fail"),
    ]
    registry = reg(spark, ("test://s/1", "u1"), ("test://s/2", "u2"), ("test://s/3", "u3"))
    out = [(r.testcase_uuid, r.streak, r.since, r.last_pass, r.position) for r in reports.current_failure_streaks(
        runs_df(spark, rows), registry, SUITE, 7, date(2025, 6, 30)).collect()]
    assert sorted(out) == [("u1", 2, "2025-06-26", "2025-06-25", 1), ("u2", 2, "2025-06-24", None, 2)]


def test_streak_summaries_combine_like_a_plain_scan(spark):
    """Random pass/fail sequences split into random segments give the same summary."""
    import random

    from pyspark.sql import functions as F

    from testpulse.operators import streaks

    rng = random.Random(3)
    rows, want = [], {}
    for key in range(40):
        seq = [rng.random() < 0.6 for _ in range(rng.randint(1, 30))]
        for i, fail in enumerate(seq):
            rows.append((key, i // 7, i % 7, i, fail))
        best = cur = 0
        for fail in seq:
            cur = cur + 1 if fail else 0
            best = max(best, cur)
        lead = next((i for i, f in enumerate(seq) if not f), len(seq))
        trail = next((i for i, f in enumerate(reversed(seq)) if not f), len(seq))
        want[key] = (len(seq), all(seq), lead, trail, best)
    df = spark.createDataFrame(rows, "k int, seg int, pos int, i int, fail boolean")
    events = df.select("k", "seg", "pos", *streaks.event_summary(F.col("fail")))
    segs = streaks.combine(events, ["k", "seg"], ["pos"])
    whole = streaks.combine(segs, ["k"], ["seg"])
    got = {r.k: (r.n, r.all_fail, r.prefix, r.suffix, r.best) for r in whole.collect()}
    assert got == want


def test_longest_failure_streaks(spark):
    base = datetime(2025, 6, 25, 10, 0, 0)
    statuses = ["soft_fail", "soft_fail", "passed", "soft_fail", "soft_fail", "soft_fail", "passed", "soft_fail"]
    rows = [run("2025-06-25", "u1", status=s, ts=base + timedelta(minutes=37 * i)) for i, s in enumerate(statuses)]
    rows += [run("2025-06-26", "u2", status="passed"), run("2025-06-27", "u3", status="soft_fail"),
             run("2025-06-27", "u3", status="soft_fail")]
    registry = reg(spark, ("test://s/1", "u1"), ("test://s/2", "u2"), ("test://s/3", "u3"))
    out = sorted((r.testcase_uuid, r.runs, r.longest_streak, r.current_streak) for r in
                 reports.longest_failure_streaks(runs_df(spark, rows), registry, SUITE, 7, date(2025, 6, 30)).collect())
    assert out == [("u1", 8, 3, 1), ("u3", 2, 2, 2)]


def test_currently_unsound_ignores_runs_after_as_of(spark):
    unsound = "TEST_STABILITY_TYPE_UNSOUND"
    rows = [
        run("2025-06-25", "u1", stability=unsound, ts=datetime(2025, 6, 25, 1), pct=40.0),
        run("2025-07-02", "u1", stability="TEST_STABILITY_TYPE_STABLE", ts=datetime(2025, 7, 2, 1)),
    ]
    current = cases_df(spark, [case("2025-06-01", "u1", "test://s/u1")]).select("msg.uuid", "msg.asset_uuid", "msg.uri")
    members = spark.createDataFrame([("test://s/u1",)], "test_uri string")
    df = runs_df(spark, rows)
    replay = reports.currently_unsound(df, current, members, 7, date(2025, 6, 30)).collect()
    assert [(r.uri, r.reliability_pct) for r in replay] == [("test://s/u1", 40.0)]
