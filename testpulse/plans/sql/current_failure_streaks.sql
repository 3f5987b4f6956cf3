-- Registered versions of one suite still failing: failed counted runs since their last pass.
WITH c AS (
  SELECT msg.testcase_uuid AS uuid, msg.status AS status, datestr, ts, coalesce(msg.stdout_uri, '') AS o FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{as_of}' - {days} AND DATE '{as_of}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail') AND msg.testcase_uuid IS NOT NULL),
lp AS (SELECT uuid, max((datestr, ts, o)) AS k FROM c WHERE status = 'passed' GROUP BY uuid),
after AS (
  SELECT c.uuid, c.datestr, lp.k FROM c LEFT JOIN lp ON c.uuid = lp.uuid
  WHERE c.status <> 'passed' AND (lp.k IS NULL OR (c.datestr, c.ts, c.o) > lp.k)),
s AS (SELECT uuid, CAST(count(*) AS BIGINT) AS streak, min(datestr) AS since, max(k[1]) AS last_pass FROM after GROUP BY uuid),
urimap AS (SELECT uuid, arg_max(uri, (last_updated IS NOT NULL, last_updated, uri)) AS uri FROM registry WHERE suite = '{suite}' GROUP BY uuid)
SELECT s.uuid AS testcase_uuid, urimap.uri, s.streak, s.since, s.last_pass,
  CAST(row_number() OVER (ORDER BY s.streak DESC, s.uuid) AS INTEGER) AS position
FROM s JOIN urimap ON s.uuid = urimap.uuid
