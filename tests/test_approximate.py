"""Approximate queries stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

from testpulse.plans import jobs
from tests.conftest import data_dir, duck_views


def test_reliability_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.suite: r for r in jobs.reliability_pct_quantiles_job(spark, folder).collect()}
    con = duck_views(folder)
    values = con.sql("""
        SELECT reg.suite, r.msg.reliability_pct AS v FROM test_runs r
        JOIN (SELECT DISTINCT suite, uuid FROM registry) reg ON r.msg.testcase_uuid = reg.uuid
        WHERE TRY_CAST(r.datestr AS DATE) BETWEEN DATE '2025-06-20' AND DATE '2025-06-30'
          AND r.msg.runner = 'gate' AND r.msg.status IN ('passed', 'execution_failed', 'soft_fail')
          AND r.msg.reliability_pct IS NOT NULL""").fetchall()
    by_suite: dict[str, list[float]] = {}
    for s, v in values:
        by_suite.setdefault(s, []).append(v)
    assert set(got) == set(by_suite)
    for suite, vals in by_suite.items():
        row = got[suite]
        assert row["values"] == len(vals)
        n = len(vals)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            below = sum(x < v for x in vals) / n
            at_or_below = sum(x <= v for x in vals) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (suite, q, v)


def test_approx_distinct_failing_tests_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.datestr: r for r in jobs.approx_distinct_failing_tests_job(spark, folder).collect()}
    con = duck_views(folder)
    exact = con.sql("""
        SELECT datestr, count(*) AS runs, count(DISTINCT msg.testcase_uuid) AS tests FROM test_runs
        WHERE msg.runner = 'gate' AND msg.status IN ('execution_failed', 'soft_fail')
          AND msg.testcase_uuid IS NOT NULL AND msg.testcase_uuid <> '' GROUP BY datestr""").fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for d, runs, tests in exact:
        assert got[d].failing_runs == runs
        assert abs(got[d].failing_tests - tests) <= 0.05 * tests
