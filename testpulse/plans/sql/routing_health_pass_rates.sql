-- CI pass rate of registered tests per service routing health level.
WITH r AS (
  SELECT msg.testcase_uuid AS uuid, msg.service_routing_health_level AS lvl, msg.status AS status FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')
    AND msg.testcase_uuid IN (SELECT uuid FROM registry)),
agg AS (
  SELECT lvl AS service_routing_health_level, CAST(count(DISTINCT uuid) AS BIGINT) AS tests,
    CAST(count(*) FILTER (WHERE status = 'passed') AS BIGINT) AS passed, CAST(count(*) AS BIGINT) AS total
  FROM r GROUP BY lvl)
SELECT *, CAST(printf('%.2f', passed::DOUBLE / total * 100) AS DOUBLE) AS pass_rate FROM agg
