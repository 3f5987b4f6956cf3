-- Weekly CI pass counts and pass rate per registered test version of one suite.
WITH r AS (
  SELECT msg.testcase_uuid AS uuid, TRY_CAST(datestr AS DATE) AS d, msg.status AS status FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{history_start}' AND DATE '{history_end}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')
    AND msg.testcase_uuid IN (SELECT uuid FROM registry WHERE suite = '{suite}')),
agg AS (
  SELECT uuid AS testcase_uuid, CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start,
    CAST(count(*) FILTER (WHERE status = 'passed') AS BIGINT) AS passed, CAST(count(*) AS BIGINT) AS total
  FROM r GROUP BY 1, 2),
p AS (SELECT *, CAST(printf('%.2f', passed::DOUBLE / total * 100) AS DOUBLE) AS pass_rate FROM agg)
SELECT *, CASE WHEN pass_rate > 95 THEN '>95%' WHEN pass_rate >= 90 THEN '90-95%' WHEN pass_rate >= 80 THEN '80-90%' ELSE '<80%' END AS reliability_bucket FROM p
