-- Per registered suite and arrival day: CI pass counts and pass rate of its registered tests.
WITH reg AS (SELECT DISTINCT suite, uuid FROM registry),
r AS (
  SELECT datestr, msg.testcase_uuid AS uuid, msg.status AS status FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{history_start}' AND DATE '{history_end}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')),
agg AS (
  SELECT reg.suite, r.datestr, CAST(count(DISTINCT r.uuid) AS BIGINT) AS tests,
    CAST(count(*) FILTER (WHERE r.status = 'passed') AS BIGINT) AS passed, CAST(count(*) AS BIGINT) AS total
  FROM r JOIN reg ON r.uuid = reg.uuid GROUP BY reg.suite, r.datestr)
SELECT suite, datestr, tests, passed, total, CAST(printf('%.2f', passed::DOUBLE / total * 100) AS DOUBLE) AS pass_rate FROM agg
