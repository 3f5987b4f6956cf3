-- Per first changed service: counted runs paired with their pipeline's events, and their pass rate.
WITH r AS (
  SELECT msg.testcase_uuid AS uuid, msg.pipelinerun_uuid AS pid, msg.status AS status FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')),
e AS (
  SELECT msg.pipelinerun.uuid AS pid, msg.pipelinerun.changeScope.services[1] AS service FROM pipeline_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}' AND msg.pipelinerun.changeScope.services[1] IS NOT NULL),
agg AS (
  SELECT e.service, CAST(count(*) AS BIGINT) AS runs, CAST(count(*) FILTER (WHERE r.status = 'passed') AS BIGINT) AS passed,
    CAST(count(DISTINCT r.uuid) AS BIGINT) AS tests
  FROM r JOIN e ON r.pid = e.pid GROUP BY e.service)
SELECT service, runs, runs - passed AS failed, passed, CAST(printf('%.2f', passed::DOUBLE / runs * 100) AS DOUBLE) AS pass_rate, tests FROM agg
