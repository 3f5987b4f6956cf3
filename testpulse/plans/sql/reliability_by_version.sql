-- Pass rate of each version of the registered tests, versions in the order of their first day.
WITH g AS (SELECT DISTINCT suite, lower(uri) AS test_uri FROM registry),
v AS (
  SELECT lower(msg.uri) AS test_uri, msg.uuid AS testcase_uuid, min(datestr) AS first_day FROM test_cases
  WHERE msg.uuid <> '' AND lower(msg.uri) IN (SELECT test_uri FROM g) GROUP BY 1, 2),
n AS (SELECT *, row_number() OVER (PARTITION BY test_uri ORDER BY first_day, testcase_uuid) AS version FROM v),
c AS (
  SELECT msg.testcase_uuid AS testcase_uuid, count(*) FILTER (msg.status = 'passed') AS passed, count(*) AS total FROM test_runs
  WHERE msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail') GROUP BY 1),
r AS (SELECT n.*, passed, total, CAST(printf('%.2f', passed / total * 100) AS DOUBLE) AS pass_rate FROM n JOIN c USING (testcase_uuid)),
w AS (SELECT *, lag(pass_rate) OVER (PARTITION BY test_uri ORDER BY version) AS previous_rate FROM r)
SELECT g.suite, w.*, EXISTS (SELECT 1 FROM registry x WHERE x.suite = g.suite AND lower(x.uri) = w.test_uri AND x.uuid = w.testcase_uuid) AS registered
FROM w JOIN g USING (test_uri)
