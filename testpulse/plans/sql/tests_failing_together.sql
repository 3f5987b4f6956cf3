-- Pairs of registered tests that failed in one pipeline, compared with chance over the pipelines that ran both.
WITH o AS (
  SELECT msg.testcase_uuid AS t, msg.pipelinerun_uuid AS p, bool_or(msg.status <> 'passed') AS f FROM test_runs
  WHERE msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')
    AND msg.testcase_uuid <> '' AND msg.pipelinerun_uuid <> '' AND msg.testcase_uuid IN (SELECT uuid FROM registry) GROUP BY 1, 2)
SELECT a.t AS testcase_a, b.t AS testcase_b, count(*) AS ran_together, count(*) FILTER (a.f) AS failed_a, count(*) FILTER (b.f) AS failed_b,
       count(*) FILTER (a.f AND b.f) AS both_failed, both_failed * ran_together / (failed_a * failed_b) AS lift
FROM o a JOIN o b ON a.p = b.p AND a.t < b.t GROUP BY 1, 2 HAVING both_failed > 0
