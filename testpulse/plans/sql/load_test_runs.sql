-- The run log flattened, one row per input row with a valid day.
SELECT CAST(datestr AS DATE) AS day, datestr, ts, msg.testcase_uuid AS testcase_uuid, msg.pipelinerun_uuid AS pipelinerun_uuid,
  msg.runner AS runner, msg.status AS status, msg.test_stability_type AS test_stability_type, msg.reliability_pct AS reliability_pct,
  msg.test_scopes AS test_scopes, msg.test_run_error_results AS test_run_error_results, msg.stdout_uri AS stdout_uri,
  msg.stderr_uri AS stderr_uri, msg.service_routing_health_level AS service_routing_health_level, msg.tenancy AS tenancy
FROM test_runs WHERE length(datestr) = 10 AND try_strptime(datestr, '%Y-%m-%d') IS NOT NULL
