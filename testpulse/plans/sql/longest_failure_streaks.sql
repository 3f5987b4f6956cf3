-- Per registered version of one suite: longest and current runs of consecutive failed counted runs.
WITH c AS (
  SELECT msg.testcase_uuid AS uuid, datestr, ts, coalesce(msg.stdout_uri, '') AS o, msg.status AS status,
         msg.status <> 'passed' AS fail
  FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{as_of}' - {days} AND DATE '{as_of}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail') AND msg.testcase_uuid IS NOT NULL),
r AS (
  SELECT *, sum(CASE WHEN fail THEN 0 ELSE 1 END) OVER (PARTITION BY uuid ORDER BY datestr, ts, o, status
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS passes FROM c),
runs AS (SELECT uuid, count(*) AS n, max(passes) AS total_passes FROM r GROUP BY uuid),
isl AS (SELECT uuid, passes, count(*) AS len FROM r WHERE fail GROUP BY uuid, passes),
best AS (SELECT uuid, max(len) AS longest FROM isl GROUP BY uuid),
cur AS (SELECT isl.uuid, max(len) AS current FROM isl JOIN runs ON isl.uuid = runs.uuid AND isl.passes = runs.total_passes GROUP BY isl.uuid),
urimap AS (SELECT uuid, arg_max(uri, (last_updated IS NOT NULL, last_updated, uri)) AS uri FROM registry WHERE suite = '{suite}' GROUP BY uuid)
SELECT runs.uuid AS testcase_uuid, urimap.uri, CAST(runs.n AS BIGINT) AS runs, CAST(best.longest AS BIGINT) AS longest_streak,
  CAST(coalesce(cur.current, 0) AS BIGINT) AS current_streak,
  CAST(row_number() OVER (ORDER BY best.longest DESC, runs.uuid) AS INTEGER) AS position
FROM runs JOIN best ON runs.uuid = best.uuid LEFT JOIN cur ON runs.uuid = cur.uuid JOIN urimap ON runs.uuid = urimap.uuid
