-- Registered versions of one suite with failed gated runs in the trailing window.
WITH reg AS (SELECT DISTINCT uuid FROM registry WHERE suite = '{suite}'),
f AS (
  SELECT datestr, ts, msg.testcase_uuid AS uuid, msg.status AS status, msg.test_stability_type AS st,
         msg.tenancy AS tenancy, msg.stdout_uri AS stdout_uri, msg.stderr_uri AS stderr_uri, msg.test_scopes AS scopes
  FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{as_of}' - {days} AND DATE '{as_of}'
    AND msg.runner = '{runner}' AND msg.status IN ('execution_failed', 'soft_fail')
    AND msg.testcase_uuid IS NOT NULL AND msg.testcase_uuid <> '' AND msg.testcase_uuid IN (SELECT uuid FROM reg)),
runs AS (
  SELECT uuid, CAST(count(*) AS BIGINT) AS failed_count,
         arg_max(struct_pack(status := status, st := st, tenancy := tenancy, stdout_uri := stdout_uri, stderr_uri := stderr_uri),
                 (datestr, ts, stdout_uri)) AS newest
  FROM f GROUP BY uuid),
acts AS (
  SELECT uuid, unnest(list_transform(
           list_filter(string_split(scopes, chr(2)), lambda e: starts_with(e, 'FAIL' || chr(3) || 'test://')),
           lambda e: regexp_extract(split_part(e, chr(3), 2), '([^/]*)$', 1))) AS action
  FROM f WHERE scopes IS NOT NULL),
ac AS (SELECT uuid, action, CAST(count(*) AS BIGINT) AS c FROM acts GROUP BY uuid, action),
al AS (SELECT uuid, list(struct_pack(action := action, count := c) ORDER BY action) AS failed_actions FROM ac GROUP BY uuid),
urimap AS (
  SELECT uuid, arg_max(uri, (last_updated IS NOT NULL, last_updated, uri)) AS uri
  FROM registry WHERE suite = '{suite}' GROUP BY uuid)
SELECT r.uuid AS testcase_uuid, m.uri, r.failed_count, r.newest.status AS status, r.newest.st AS test_stability_type,
  r.newest.tenancy AS tenancy, r.newest.stdout_uri AS stdout_uri, r.newest.stderr_uri AS stderr_uri,
  coalesce(al.failed_actions, []) AS failed_actions,
  CAST(row_number() OVER (ORDER BY r.failed_count DESC, r.uuid) AS INTEGER) AS position
FROM runs r JOIN urimap m ON r.uuid = m.uuid LEFT JOIN al ON r.uuid = al.uuid
