-- Per registered suite and tenancy: counted CI runs, failed runs and failure rate.
WITH reg AS (SELECT DISTINCT suite, uuid FROM registry),
r AS (
  SELECT msg.testcase_uuid AS uuid, msg.tenancy AS tenancy, msg.status AS status FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')),
agg AS (
  SELECT reg.suite, r.tenancy, CAST(count(*) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE r.status IN ('execution_failed', 'soft_fail')) AS BIGINT) AS failed
  FROM r JOIN reg ON r.uuid = reg.uuid GROUP BY reg.suite, r.tenancy)
SELECT suite, tenancy, total, failed, CAST(printf('%.2f', failed::DOUBLE / total * 100) AS DOUBLE) AS failure_rate FROM agg
