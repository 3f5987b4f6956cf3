-- CI runs in a date range paired with their pipeline's qualifying change events.
SELECT r.datestr AS run_datestr, p.datestr AS event_datestr, r.msg.testcase_uuid AS testcase_uuid,
  r.msg.pipelinerun_uuid AS pipelinerun_uuid, r.msg.runner AS runner, r.msg.status AS status,
  p.msg.pipelinerun.changeScope.services[1] AS first_service
FROM test_runs r JOIN pipeline_runs p ON r.msg.pipelinerun_uuid = p.msg.pipelinerun.uuid
WHERE TRY_CAST(r.datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
  AND TRY_CAST(p.datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
  AND p.msg.pipelinerun.changeScope.services[1] IS NOT NULL
  AND p.msg.pipelinerun.changeScope.services[1] <> '{excluded_service}'
