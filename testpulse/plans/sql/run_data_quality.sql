-- Per arrival day of the CI run log: rows, repeats, missing ids, non-final statuses, unregistered and late rows.
WITH t AS (SELECT * FROM test_runs),
dist AS (SELECT datestr, count(*) AS n FROM (SELECT DISTINCT datestr, ts, msg FROM t) GROUP BY datestr),
agg AS (
  SELECT datestr, count(*) AS rows,
    count(*) FILTER (WHERE msg.testcase_uuid IS NULL OR msg.testcase_uuid = '') AS missing_uuid,
    count(*) FILTER (WHERE msg.status IS NULL OR msg.status NOT IN ('passed', 'execution_failed', 'soft_fail')) AS non_final_status,
    count(*) FILTER (WHERE msg.testcase_uuid <> '' AND msg.testcase_uuid NOT IN (SELECT uuid FROM registry)) AS unregistered,
    count(*) FILTER (WHERE TRY_CAST(datestr AS DATE) > CAST(ts AS DATE)) AS late_rows
  FROM t GROUP BY datestr)
SELECT agg.datestr, CAST(rows AS BIGINT) AS rows, CAST(rows - dist.n AS BIGINT) AS repeated_rows, CAST(missing_uuid AS BIGINT) AS missing_uuid,
  CAST(non_final_status AS BIGINT) AS non_final_status, CAST(unregistered AS BIGINT) AS unregistered, CAST(late_rows AS BIGINT) AS late_rows
FROM agg JOIN dist ON agg.datestr = dist.datestr
