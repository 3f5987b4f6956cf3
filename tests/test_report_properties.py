"""Reports on random small tables agree with direct Python implementations of their rules.

All ids, URIs, cities and log links are made up for the tests.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from testpulse.plans import reports
from tests.builders import probe, probes_df, registry_df, run, runs_df

SUITE = "suite-a"
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DAYS = [date(2025, 6, 18) + timedelta(days=i) for i in range(16)]
UUIDS = ["u1", "u2", "u3", "u4", "", None]
STATUSES = ["passed", "execution_failed", "soft_fail", "skipped", "PASSED", None]
RUNNERS = ["gate", "gate", "gate", "adhoc", "Gate", None]
SCOPES = [None, "", "FAIL\x03test://a/x", "FAIL\x03test://a/x\x02FAIL\x03test://b/y/\x02PASS\x03test://c/z",
          "FAIL\x03hook://h\x02FAIL\x03test://d/X"]

run_rows = st.lists(
    st.tuples(st.sampled_from(DAYS), st.integers(0, 5), st.sampled_from(UUIDS), st.sampled_from(STATUSES),
              st.sampled_from(RUNNERS), st.sampled_from(SCOPES), st.sampled_from(["log://1", "log://2", None])),
    min_size=1, max_size=40,
)


def build_runs(rows):
    out = []
    for day, hour, uuid, status, runner, scopes, stdout in rows:
        ts = datetime(day.year, day.month, day.day, hour)
        r = run(day.isoformat(), uuid, status=status, runner=runner, ts=ts, scopes=scopes, stdout=stdout,
                tenancy=f"t{hour}")
        out.append(r)
    # The first version owns most rows: repeat its rows to make it hot.
    return out + [r for r in out if r[2][0] == "u1"] * 3


def registry(spark):
    rows = [(SUITE, "test://s/1", "u1", datetime(2025, 1, 1)), (SUITE, "test://s/2", "u2", None),
            (SUITE, "test://s/2b", "u2", None), (SUITE, "test://s/3", "u3", datetime(2025, 2, 1)),
            ("other", "test://o/4", "u4", datetime(2025, 1, 1))]
    return registry_df(spark, rows)


URI = {"u1": "test://s/1", "u2": "test://s/2b", "u3": "test://s/3"}


def rate(p, t):
    return round(p / t * 100, 2) if t else 0.0


@SETTINGS
@given(run_rows)
def test_run_reliability_matches_rules(spark, rows):
    data = build_runs(rows)
    start, end = date(2025, 6, 20), date(2025, 6, 30)
    got = {r.testcase_uuid: (r.test_uri, r.passed, r.total, r.pass_rate, r.tenancy)
           for r in reports.run_reliability(runs_df(spark, data), registry(spark), SUITE, start, end).collect()}
    groups = defaultdict(list)
    for datestr, ts, msg in data:
        uuid, _, runner, status = msg[0], msg[1], msg[2], msg[3]
        if (uuid in URI and runner == "gate" and status in ("passed", "execution_failed", "soft_fail")
                and start <= date.fromisoformat(datestr) <= end):
            groups[uuid].append((datestr, ts, msg[8] or "", msg))
    want = {}
    for uuid, items in groups.items():
        passed = sum(1 for i in items if i[3][3] == "passed")
        first = min(items, key=lambda i: (i[0], i[1], i[2] != "", i[2]))
        want[uuid] = (URI[uuid], passed, len(items), rate(passed, len(items)), first[3][11])
    assert got == want


@SETTINGS
@given(run_rows)
def test_failing_tests_match_rules(spark, rows):
    data = build_runs(rows)
    as_of, days = date(2025, 6, 30), 7
    got = {r.testcase_uuid: (r.failed_count, sorted((a.action, a["count"]) for a in r.failed_actions))
           for r in reports.failing_tests(runs_df(spark, data), registry(spark), SUITE, days, as_of).collect()}
    want_counts = defaultdict(int)
    want_actions = defaultdict(lambda: defaultdict(int))
    for datestr, _, msg in data:
        uuid, runner, status, scopes = msg[0], msg[2], msg[3], msg[6]
        day = date.fromisoformat(datestr)
        if uuid in URI and runner == "gate" and status in ("execution_failed", "soft_fail") and \
                as_of - timedelta(days=days) <= day <= as_of:
            want_counts[uuid] += 1
            for entry in (scopes or "").split("\x02"):
                if entry.startswith("FAIL\x03test://"):
                    want_actions[uuid][entry.split("\x03")[1].rsplit("/", 1)[-1]] += 1
    want = {u: (n, sorted(want_actions[u].items())) for u, n in want_counts.items()}
    assert got == want


probe_rows = st.lists(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(["test://s/1/v", "test://s/1/w", "test://s/2b/v", "test://s/2b/",
                                                      "test://o/4/v", "TEST://S/1/v", None]),
              st.sampled_from(["true", "TRUE", "false", None]), st.sampled_from(["Avalon", "Bree", "", None, "bree"]),
              st.integers(0, 5)),
    min_size=1, max_size=40,
)


@SETTINGS
@given(probe_rows)
def test_probe_reliability_matches_rules(spark, rows):
    data = [probe(d.isoformat(), t, res, c, datetime(d.year, d.month, d.day, h)) for d, t, res, c, h in rows]
    start, end = date(2025, 6, 20), date(2025, 6, 30)
    got = {r.test_uri: (r.passed_count, r.total_count, r.pass_rate, r.failing_cities, r.probe_uri)
           for r in reports.probe_reliability(probes_df(spark, data), registry(spark), SUITE, start, end).collect()}
    registered = {"test://s/1", "test://s/2", "test://s/2b", "test://s/3"}
    groups = defaultdict(list)
    for datestr, (starttime, (test, city, result)) in data:
        if test is None or not start <= date.fromisoformat(datestr) <= end:
            continue
        i = test.rfind("/")
        parent = test[:i] if 0 <= i < len(test) - 1 else test
        if parent in registered:
            groups[parent].append((datestr, starttime, test, city or "unknown", result == "true"))
    want = {}
    for uri, items in groups.items():
        passed = sum(1 for i in items if i[4])
        failing = {i[3] for i in items if not i[4]}
        last = max(items, key=lambda i: (i[0], i[1], i[2]))
        want[uri] = (passed, len(items), rate(passed, len(items)), len(failing), last[2])
    assert got == want
