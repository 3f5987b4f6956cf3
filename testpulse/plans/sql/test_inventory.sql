-- Every test URI that any source knows, ignoring case.
WITH s AS (SELECT lower(field_value) AS u, issue_id FROM issue_fields WHERE field_name = '{uri_field}'),
c AS (SELECT lower(msg.uri) AS u, msg.uuid AS uuid, datestr FROM test_cases),
g AS (SELECT lower(uri) AS u, uuid, suite FROM registry),
b AS (SELECT lower(regexp_replace(msg.traitsmap.test, '/[^/]+$', '', 's')) AS u, datestr FROM probe_results),
r AS (
  SELECT msg.testcase_uuid AS uuid, max(datestr) AS d FROM test_runs
  WHERE msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail') AND msg.testcase_uuid <> '' GROUP BY 1),
ru AS (SELECT u, max(d) AS d FROM (SELECT u, uuid FROM c UNION SELECT u, uuid FROM g) JOIN r USING (uuid) GROUP BY 1),
a AS (SELECT u FROM s UNION SELECT u FROM c UNION SELECT u FROM g UNION SELECT u FROM b)
SELECT a.u AS test_uri, (SELECT count(DISTINCT issue_id) FROM s WHERE s.u = a.u) AS stories, (SELECT count(DISTINCT suite) FROM g WHERE g.u = a.u) AS suites,
       (SELECT max(datestr) FROM c WHERE c.u = a.u) AS last_defined, (SELECT max(d) FROM ru WHERE ru.u = a.u) AS last_run,
       (SELECT max(datestr) FROM b WHERE b.u = a.u) AS last_probe
FROM a WHERE a.u <> ''
