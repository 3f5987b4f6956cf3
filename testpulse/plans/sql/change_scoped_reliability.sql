-- Per active test URI: pass rate in whole percents over runs with a qualifying change event.
WITH cases AS (@@discover_active_tests@@),
runs AS (
  SELECT msg.testcase_uuid AS uuid, msg.pipelinerun_uuid AS pid, msg.status AS status FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')),
pipes AS (
  SELECT msg.pipelinerun.uuid AS pid FROM pipeline_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND msg.pipelinerun.changeScope.services[1] IS NOT NULL AND msg.pipelinerun.changeScope.services[1] <> '{excluded_service}'),
agg AS (
  SELECT c.uri AS test_uri, CAST(count(*) FILTER (WHERE r.status = 'passed') AS BIGINT) AS passed_count, CAST(count(*) AS BIGINT) AS total_count
  FROM runs r JOIN cases c ON r.uuid = c.uuid JOIN pipes p ON r.pid = p.pid GROUP BY c.uri),
r AS (SELECT *, CAST((200 * passed_count + total_count) // (2 * total_count) AS DOUBLE) AS pass_rate FROM agg)
SELECT test_uri, pass_rate, passed_count, total_count,
  CASE WHEN pass_rate > 95 THEN '>95%' WHEN pass_rate >= 90 THEN '90-95%' WHEN pass_rate >= 80 THEN '80-90%' ELSE '<80%' END AS reliability_bucket
FROM r
