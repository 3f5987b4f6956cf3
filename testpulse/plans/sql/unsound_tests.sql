-- Registered versions of one suite with unsound counted runs in the trailing window.
WITH reg AS (SELECT DISTINCT uuid FROM registry WHERE suite = '{suite}'),
r AS (
  SELECT msg.testcase_uuid AS uuid, msg.reliability_pct AS pct, msg.test_stability_type AS st
  FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{as_of}' - {days} AND DATE '{as_of}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')
    AND msg.test_stability_type = '{unsound}' AND msg.testcase_uuid IN (SELECT uuid FROM reg)),
agg AS (SELECT uuid, avg(pct::DECIMAL(30, 12)) AS m, max(st) AS st FROM r GROUP BY uuid),
urimap AS (
  SELECT uuid, arg_max(uri, (last_updated IS NOT NULL, last_updated, uri)) AS uri
  FROM registry WHERE suite = '{suite}' GROUP BY uuid),
rep AS (
  SELECT a.uuid AS testcase_uuid, m.uri AS test_uri,
         coalesce(CAST(printf('%.2f', a.m::DOUBLE) AS DOUBLE), 0.0) AS avg_reliability, a.st AS stability_type
  FROM agg a JOIN urimap m ON a.uuid = m.uuid)
SELECT testcase_uuid, test_uri, avg_reliability,
  CASE WHEN avg_reliability > 95 THEN '>95%' WHEN avg_reliability >= 90 THEN '90-95%' WHEN avg_reliability >= 80 THEN '80-90%' ELSE '<80%' END AS reliability_bucket,
  stability_type,
  CAST(row_number() OVER (ORDER BY avg_reliability, testcase_uuid) AS INTEGER) AS position
FROM rep
