-- Registered tests with pipelines in which they both passed and failed; rows equal in every column are one run.
WITH r AS (
  SELECT DISTINCT * FROM test_runs WHERE msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')
    AND msg.testcase_uuid <> '' AND msg.pipelinerun_uuid <> ''),
p AS (
  SELECT msg.testcase_uuid AS testcase_uuid, bool_or(msg.status = 'passed') AND bool_or(msg.status <> 'passed') AS mixed,
         coalesce(bool_or(msg.test_stability_type = '{unsound}'), false) AS flagged
  FROM r GROUP BY msg.testcase_uuid, msg.pipelinerun_uuid HAVING count(*) >= 2),
t AS (SELECT testcase_uuid, count(*) AS rerun_pipelines, count(*) FILTER (mixed) AS mixed_pipelines,
             count(*) FILTER (mixed AND NOT flagged) AS unflagged_pipelines FROM p GROUP BY 1)
SELECT suite, t.*, mixed_pipelines / rerun_pipelines AS mixed_rate
FROM t JOIN (SELECT DISTINCT suite, uuid FROM registry) g ON g.uuid = testcase_uuid WHERE mixed_pipelines > 0
