-- Per registered failing version of one suite and failed step: occurrences in the window.
WITH reg AS (SELECT DISTINCT uuid FROM registry WHERE suite = '{suite}'),
f AS (
  SELECT msg.testcase_uuid AS uuid, msg.test_scopes AS scopes
  FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{as_of}' - {days} AND DATE '{as_of}'
    AND msg.runner = '{runner}' AND msg.status IN ('execution_failed', 'soft_fail')
    AND msg.testcase_uuid IS NOT NULL AND msg.testcase_uuid <> '' AND msg.testcase_uuid IN (SELECT uuid FROM reg)),
acts AS (
  SELECT uuid, unnest(list_transform(
           list_filter(string_split(scopes, chr(2)), lambda e: starts_with(e, 'FAIL' || chr(3) || 'test://')),
           lambda e: regexp_extract(split_part(e, chr(3), 2), '([^/]*)$', 1))) AS action
  FROM f WHERE scopes IS NOT NULL)
SELECT uuid AS testcase_uuid, action, CAST(count(*) AS BIGINT) AS occurrences FROM acts GROUP BY uuid, action
