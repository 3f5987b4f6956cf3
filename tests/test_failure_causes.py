"""Errors, flakes, joint failures, shifts, versions and outages on hand-worked rows (all made up)."""

from __future__ import annotations

import random
from datetime import date, datetime
from itertools import combinations

import pytest

from testpulse.plans import failures, forecast, history, outages, quarantine, story_repairs
from tests.builders import case, cases_df, pipeline_event, pipelines_df, probe, probes_df, registry_df, run, runs_df

SUITE = "suite-a"


def registry(spark, *uuids, suite=SUITE):
    return registry_df(spark, [(suite, f"test://s/{u}", u, None) for u in uuids] * 2)


def failing(day, uuid, error, ts=None, **more):
    row = run(day, uuid, "soft_fail", ts=ts, **more)
    return (*row[:2], (*row[2][:7], error, *row[2][8:]))


def test_errors_are_grouped_regardless_of_numbers(spark):
    late = datetime(2025, 6, 30, 9)
    rows = [failing("2025-06-30", "a", "port 80 refused\nat 1", late, stdout="log://2"), failing("2025-06-30", "a", "port 8080 refused", late, stdout="log://10"),
            failing("2025-06-01", "a", "port 1 refused"), failing("2025-06-25", "a", "Port 1 refused"), failing("2025-06-25", "a", "\n5"),
            failing("2025-06-01", "a", "only earlier"), failing("2025-06-25", "a", ""), failing("2025-06-25", "a", None), failing("2025-06-25", "b", "x"),
            failing("2025-07-01", "a", "later")]
    got = failures.failing_error_summary(runs_df(spark, rows), registry(spark, "a"), "a", 7, date(2025, 6, 30)).collect()
    assert sorted((r.error_rank, r.error, r.occurrences, r.earlier, r.stdout_uri) for r in got) == [
        (1, "port # refused", 2, 1, "log://2"), (2, "", 1, 0, None), (3, "Port # refused", 1, 0, None)]


def test_a_repeated_row_is_no_rerun(spark):
    unsound = "TEST_STABILITY_TYPE_UNSOUND"
    rows = [run("2025-06-01", "a", pipeline="p1"), run("2025-06-01", "a", "soft_fail", pipeline="p1"),
            *[run("2025-06-01", "a", pipeline="p2")] * 3, run("2025-06-01", "a", pipeline="p3"), run("2025-06-02", "a", pipeline="p3"),
            run("2025-06-01", "a", "soft_fail", pipeline="p4", stability=unsound), run("2025-06-02", "a", pipeline="p4"),
            # Equal but for which of two links is missing.
            run("2025-06-01", "a", pipeline="p5", stdout="x"), run("2025-06-01", "a", pipeline="p5", stderr="x"),
            run("2025-06-01", "b", pipeline="p1"), run("2025-06-02", "b", pipeline="p1")]
    for repeats in (1, 2):
        got = failures.same_change_flakes(runs_df(spark, rows * repeats), registry(spark, "a", "b")).collect()
        assert [tuple(r) for r in got] == [(SUITE, "a", 4, 2, 1, 0.5)]


@pytest.mark.parametrize("block", [500, 3])
def test_joint_failures_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(failures, "PAIRED_TESTS", block)
    draw = random.Random(5)
    outcomes = {(f"t{t}", f"p{p}"): draw.random() < (0.9 if p == 0 else 0.2) for t in range(25) for p in range(8) if p == 0 or draw.random() < 0.5}
    rows = [run("2025-06-01", t, "soft_fail" if bad else "passed", pipeline=p) for (t, p), bad in outcomes.items()]
    rows += [run("2025-06-01", "t0", pipeline=None), run("2025-06-01", "unknown", "soft_fail", pipeline="p0")]
    want = {}
    for a, b in combinations(sorted({t for t, _ in outcomes}), 2):
        both = [(outcomes[a, p], outcomes[b, p]) for p in {p for _, p in outcomes} if (a, p) in outcomes and (b, p) in outcomes]
        joint, failed_a, failed_b = sum(x and y for x, y in both), sum(x for x, _ in both), sum(y for _, y in both)
        if joint:
            want[a, b] = (len(both), failed_a, failed_b, joint, pytest.approx(joint * len(both) / (failed_a * failed_b)))
    got = failures.tests_failing_together(runs_df(spark, rows + rows[:9]), registry(spark, *{t for t, _ in outcomes})).collect()
    assert {(r.testcase_a, r.testcase_b): tuple(r)[2:] for r in got} == want and len(got) == len(want) > 100


def test_failure_report_rows(spark, scratch_dir):
    scopes = "\x02".join(["PASS\x03test://s/open", "FAIL\x03hook://x", "FAIL\x03test://s/pay\x03x", "FAIL\x03test://s/ship"])
    rows = [failing("2025-06-01", "a", "long\ntext", scopes=scopes)] * 2 + [failing("2025-06-02", "a", None, scopes="FAIL\x03test://s/"), run("2025-06-01", "a")]
    tests = registry(spark, "a").union(registry(spark, "a", suite="Other"))

    def stored(days):
        got = failures.build_failure_report(spark, runs_df(spark, [r for r in rows if r[0] in days]), tests, f"{scratch_dir}/report")
        return sorted((r.datestr, r.suite, r.action_failure, r.error_message) for r in got.collect())

    want = [("2025-06-01", "Other", "pay", "long\ntext")] * 2 + [("2025-06-01", "a", "pay", "long\ntext")] * 2 + [
        ("2025-06-02", "Other", "", None), ("2025-06-02", "a", "", None)]
    assert stored(["2025-06-01", "2025-06-02"]) == want
    assert stored(["2025-06-02"]) == want  # the other day stays


def test_shift_is_the_best_split(spark):
    def days(uuid, pattern):
        return [run(f"2025-06-{i + 1:02}", uuid, "passed" if c == "+" else "soft_fail") for i, group in enumerate(pattern.split()) for c in group]

    rows = days("broke", "++ ++ -- --") + days("steady", "++ ++") + days("even", "+- +-") + days("tied", "+ - +") + days("once", "+-")
    got = {r.testcase_uuid: tuple(r)[1:] for r in history.reliability_shifts(runs_df(spark, rows), registry(spark, "broke", "steady", "even", "tied", "once")).collect()}
    assert got == {"broke": ("2025-06-03", 4, 4, 100.0, 0, 4, 0.0, 8.0),
                   "tied": ("2025-06-02", 1, 1, 100.0, 1, 2, 50.0, pytest.approx(0.75))}  # the split before the third day is as good


def test_shifts_equal_a_search_with_exact_fractions(spark):
    from fractions import Fraction

    draw = random.Random(8)
    counts = {f"t{t}": [(draw.randint(0, 3), draw.randint(0, 2)) for _ in range(9)] for t in range(60)}
    rows = [run(f"2025-06-{d + 1:02}", t, status) for t, days in counts.items() for d, (good, bad) in enumerate(days)
            for status in ["passed"] * good + ["soft_fail"] * bad]
    want = {}
    for t, days in counts.items():
        best = (Fraction(0), None)
        for d in range(1, 9):
            p, f = (sum(x[i] for x in days[:d]) for i in (0, 1))
            q, g = (sum(x[i] for x in days[d:]) for i in (0, 1))
            if sum(days[d]) and p + f and (p + q) * (f + g):
                value = Fraction((p + f + q + g) * (p * g - f * q) ** 2, (p + f) * (q + g) * (p + q) * (f + g))
                if value > best[0]:
                    best = (value, f"2025-06-{d + 1:02}")
        if best[1]:
            want[t] = (best[1], pytest.approx(float(best[0])))
    got = history.reliability_shifts(runs_df(spark, rows), registry(spark, *counts)).collect()
    assert {r.testcase_uuid: (r.shift_day, r.chi_square) for r in got} == want


def test_versions_without_runs_are_numbered_but_skipped(spark):
    cases = cases_df(spark, [case("2025-01-03", "v3", "test://s/A"), case("2025-01-01", "v1", "TEST://s/a"), case("2025-01-02", "v2", "test://s/a"),
                             case("2025-01-09", "v1", "test://s/a"), case("2025-01-01", "", "test://s/a"), case("2025-01-01", "z", "test://s/z")])
    rows = [run("2025-06-01", "v1"), run("2025-06-01", "v1", "soft_fail"), run("2025-06-01", "v3"), run("2025-06-01", "z")]
    tests = registry_df(spark, [(SUITE, "test://S/a", "v3", None), ("suite-b", "test://s/a", "v2", None)])
    got = sorted(tuple(r) for r in history.reliability_by_version(runs_df(spark, rows), cases, tests).collect())
    assert got == [(s, "test://s/a", *v, s == SUITE and v[0] == "v3") for s in (SUITE, "suite-b") for v in (
        ("v1", 1, "2025-01-01", 1, 2, 50.0, None), ("v3", 3, "2025-01-03", 1, 1, 100.0, 50.0))]


def test_outages_span_hours_and_end_at_passes(spark):
    def at(hour, test, result="false", city="X", minute=0):
        return probe("2025-06-01", f"test://s/{test}/eu", result, city, datetime(2025, 6, 1 + hour // 24, hour % 24, minute))

    rows = [at(1, "a", "true"), at(1, "a"), at(2, "a"), at(5, "b"), at(5, "b"), at(30, "c"), at(30, "c", minute=59), at(31, "b", "true"), at(31, "c"),
            at(32, "a"), at(32, "b", minute=1), at(40, "c"), at(40, "unknown", "true"), at(1, "a", None, None), at(2, "b", "TRUE", ""), at(3, "a", "x", "unknown")]
    got = outages.probe_city_outages(probes_df(spark, rows[::-1]), registry(spark, "a", "b", "c")).collect()
    day = datetime(2025, 6, 2)
    # The failures at 1:00 and 31:00 coincide with a pass.
    assert sorted(tuple(r) for r in got) == [
        ("X", datetime(2025, 6, 1, 2), day.replace(hour=6, minute=59), day.replace(hour=7), 5, 3), ("X", day.replace(hour=8), day.replace(hour=16), None, 3, 3)]


def test_forecast_learns_from_earlier_runs_only(spark):
    old = [run("2025-06-01", "bad" if i % 2 else "good", "soft_fail" if i % 2 else "passed", pipeline=f"p{i}") for i in range(40)]
    new = [("good", "n1"), ("bad", "n1"), ("young", "n1"), ("bad", "n2")]
    events = pipelines_df(spark, [pipeline_event("2025-06-01", p, s) for p, s in (("p1", ["x", None]), ("n1", ["x"]), ("n1", ["x"]), ("p2", None))])

    def forecast_with(status):
        rows = runs_df(spark, old + [run("2025-06-20", t, status, pipeline=p) for t, p in new * 2])
        return sorted(tuple(r) for r in forecast.run_failure_forecast(rows, events, date(2025, 6, 17)).collect())

    got = forecast_with("passed")
    assert [(p, t, order) for p, t, _, order in got] == [("n1", "bad", 1), ("n1", "good", 3), ("n1", "young", 2), ("n2", "bad", 1)]
    assert all(0 < chance < 1 for _, _, chance, _ in got) and got == forecast_with("soft_fail")


def test_forecast_without_history(spark):
    rows = runs_df(spark, [run("2025-06-20", "a", pipeline="p")])
    assert [tuple(r) for r in forecast.run_failure_forecast(rows, pipelines_df(spark, []), date(2025, 6, 17)).collect()] == [("p", "a", 0.5, 1)]
    assert forecast.run_failure_forecast(rows.limit(0), pipelines_df(spark, []), date(2025, 6, 17)).collect() == []


def test_quarantine_picks_equal_a_plain_greedy_search(spark):
    draw = random.Random(6)
    blockers = {f"p{p}": {f"t{draw.randint(0, 11)}" for _ in range(draw.randint(1, 3))} for p in range(80)}
    flaky = {f"t{i}" for i in range(9)}
    rows = [run("2025-06-01", t, "soft_fail", pipeline=p, stability="TEST_STABILITY_TYPE_UNSOUND" if t in flaky else None) for p, ts in blockers.items() for t in ts]
    rows += [run("2025-06-01", "t0", "soft_fail", pipeline="open"), run("2025-06-01", "t0", pipeline="open")]
    want, picked = [], set()
    while len(want) < 5:
        freed = {t: sum(ts - picked == {t} for ts in blockers.values()) for t in flaky - picked}
        best = min(freed, key=lambda t: (-freed[t], t))
        picked.add(best)
        want.append((len(want) + 1, best, freed[best], sum(bool(ts - picked) for ts in blockers.values())))
    assert [tuple(r) for r in quarantine.quarantine_plan(runs_df(spark, rows * 2), 5).collect()] == want
    assert quarantine.quarantine_plan(runs_df(spark, []), 5).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_closest_texts_equal_brute_force(spark):
    draw = random.Random(1)
    known = {"".join(draw.choices("ab/é漢", k=draw.randint(0, 9))) for _ in range(120)} | {"a" * n for n in (10, 11, 12, 13, 14, 30, 33)}
    known |= {"test://s/" + "".join(draw.choices("abcdef", k=draw.randint(0, 12))) for _ in range(120)}
    texts = set()
    for text in [*sorted(known), *sorted(known)]:
        for _ in range(draw.randint(0, 4)):
            at, new = draw.randint(0, len(text)), draw.choice(["", "a", "é", "漢"])
            text = text[:at] + new + text[at + draw.randint(0, 1) :]
        texts.add(text)
    want = {}
    for text in texts:
        fewest, closest = min((edits(text, k), k) for k in known)
        if fewest <= 2:
            want[text] = (closest, fewest)
    got = story_repairs.closest_texts(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(k,) for k in known], "known string"))
    assert {r.text: (r.closest, r.edits) for r in got.collect()} == want and len(want) > 100
