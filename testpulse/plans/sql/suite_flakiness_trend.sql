-- Per registered suite and week: active versions and those with unsound counted runs.
WITH reg AS (SELECT DISTINCT suite, uuid FROM registry),
r AS (
  SELECT msg.testcase_uuid AS uuid, TRY_CAST(datestr AS DATE) AS d, msg.test_stability_type = '{unsound}' AS unsound FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{history_start}' AND DATE '{history_end}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')),
w AS (SELECT uuid, CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start, bool_or(coalesce(unsound, false)) AS u FROM r GROUP BY 1, 2),
agg AS (SELECT reg.suite, w.week_start, CAST(count(*) AS BIGINT) AS active_tests, CAST(count(*) FILTER (WHERE w.u) AS BIGINT) AS unsound_tests
        FROM w JOIN reg ON w.uuid = reg.uuid GROUP BY 1, 2)
SELECT suite, week_start, active_tests, unsound_tests, CAST(printf('%.2f', unsound_tests::DOUBLE / active_tests * 100) AS DOUBLE) AS unsound_share FROM agg
