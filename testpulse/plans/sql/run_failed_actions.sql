-- Every failed test step named in the scope text of every CI run.
WITH t AS (
  SELECT datestr, ts, msg.testcase_uuid AS testcase_uuid, msg.stdout_uri AS stdout_uri,
         list_filter(string_split(msg.test_scopes, chr(2)), lambda e: starts_with(e, 'FAIL' || chr(3) || 'test://')) AS acts
  FROM test_runs WHERE msg.test_scopes IS NOT NULL),
u AS (SELECT datestr, ts, testcase_uuid, stdout_uri, unnest(acts) AS entry, unnest(generate_series(1, len(acts))) AS i FROM t)
SELECT datestr, ts, testcase_uuid, stdout_uri, CAST(i AS INTEGER) AS entry_index,
  regexp_extract(split_part(entry, chr(3), 2), '([^/]*)$', 1) AS action
FROM u
