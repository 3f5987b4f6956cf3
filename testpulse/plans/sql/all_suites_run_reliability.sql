-- CI reliability for every registered suite: one row per suite and test version.
WITH reg AS (SELECT DISTINCT suite, uuid FROM registry),
runs AS (
  SELECT datestr, ts, msg.testcase_uuid AS uuid, msg.status AS status, msg.test_stability_type AS st,
         msg.stdout_uri AS stdout_uri, msg.service_routing_health_level AS lvl, msg.tenancy AS tenancy
  FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')),
agg AS (
  SELECT uuid, CAST(count(*) FILTER (WHERE status = 'passed') AS BIGINT) AS passed, CAST(count(*) AS BIGINT) AS total,
         arg_min(struct_pack(st := st, stdout_uri := stdout_uri, lvl := lvl, tenancy := tenancy), (datestr, ts, stdout_uri)) AS f
  FROM runs GROUP BY uuid),
urimap AS (
  SELECT suite, uuid, arg_max(uri, (last_updated IS NOT NULL, last_updated, uri)) AS uri FROM registry GROUP BY suite, uuid),
rep AS (
  SELECT m.suite, a.uuid AS testcase_uuid, m.uri AS test_uri, passed, total,
         CAST(printf('%.2f', passed::DOUBLE / total * 100) AS DOUBLE) AS pass_rate,
         f.st AS test_stability_type, f.stdout_uri AS stdout_uri, f.lvl AS service_routing_health_level, f.tenancy AS tenancy
  FROM agg a JOIN urimap m ON a.uuid = m.uuid)
SELECT suite, testcase_uuid, test_uri, passed, total, pass_rate,
  CASE WHEN pass_rate > 95 THEN '>95%' WHEN pass_rate >= 90 THEN '90-95%' WHEN pass_rate >= 80 THEN '80-90%' ELSE '<80%' END AS reliability_bucket,
  test_stability_type, stdout_uri, service_routing_health_level, tenancy,
  CAST(row_number() OVER (PARTITION BY suite ORDER BY pass_rate, testcase_uuid) AS INTEGER) AS position
FROM rep
