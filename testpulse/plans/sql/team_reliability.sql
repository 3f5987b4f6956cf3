-- Per registered suite and owning team (tracker Team field): tests, CI pass counts and pass rate.
WITH r AS (
  SELECT msg.testcase_uuid AS uuid, msg.status AS status FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail')),
per AS (SELECT uuid, count(*) FILTER (WHERE status = 'passed') AS passed, count(*) AS total FROM r GROUP BY uuid),
tests AS (SELECT DISTINCT suite, uuid, uri FROM registry),
owners AS (
  SELECT DISTINCT u.field_value AS uri, t.field_value AS team
  FROM issue_fields u JOIN issue_fields t ON u.issue_id = t.issue_id
  WHERE u.field_name = '{uri_field}' AND t.field_name = 'Team' AND u.field_value IS NOT NULL AND t.field_value IS NOT NULL),
owned AS (SELECT DISTINCT tests.suite, tests.uuid, owners.team FROM tests JOIN owners ON tests.uri = owners.uri),
agg AS (
  SELECT owned.suite, owned.team, CAST(count(*) AS BIGINT) AS tests,
    CAST(sum(per.passed) AS BIGINT) AS passed, CAST(sum(per.total) AS BIGINT) AS total
  FROM per JOIN owned ON per.uuid = owned.uuid GROUP BY 1, 2)
SELECT suite, team, tests, passed, total, CAST(printf('%.2f', passed::DOUBLE / total * 100) AS DOUBLE) AS pass_rate FROM agg
