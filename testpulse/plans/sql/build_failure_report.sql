-- Every failed run of a registered test with its first failed step, once per suite.
WITH g AS (@@registry_uri_map@@),
r AS (
  SELECT datestr, msg.testcase_uuid AS uuid, msg.status AS run_status, msg.test_run_error_results AS error_message, msg.stdout_uri AS stdout_uri,
         msg.stderr_uri AS stderr_uri, list_filter(string_split(msg.test_scopes, chr(2)), lambda x: starts_with(x, 'FAIL' || chr(3) || 'test://')) AS failed
  FROM test_runs WHERE msg.runner = '{runner}' AND msg.status IN ('execution_failed', 'soft_fail') AND msg.testcase_uuid <> '')
SELECT datestr, regexp_replace(suite, '^suite-', '') AS suite, g.uri AS test_uri,
       CASE WHEN len(failed) > 0 THEN string_split(string_split(failed[1], chr(3))[2], '/')[-1] END AS action_failure,
       error_message, run_status, stdout_uri, stderr_uri
FROM r JOIN g ON g.uuid = r.uuid
