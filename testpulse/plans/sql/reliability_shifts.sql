-- Per registered test, the day that splits its runs with the greatest chi-square; quotients are compared exactly.
WITH d AS (
  SELECT msg.testcase_uuid AS t, datestr, count(*) FILTER (msg.status = 'passed') AS p, count(*) AS n FROM test_runs
  WHERE msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail') AND msg.testcase_uuid <> ''
    AND msg.testcase_uuid IN (SELECT uuid FROM registry) GROUP BY 1, 2),
s AS (
  SELECT b.t, b.datestr, sum(a.p) FILTER (a.datestr < b.datestr) AS p, sum(a.n) FILTER (a.datestr < b.datestr) AS m,
         sum(a.p) FILTER (a.datestr >= b.datestr) AS q, sum(a.n) FILTER (a.datestr >= b.datestr) AS k
  FROM d a JOIN d b ON a.t = b.t GROUP BY 1, 2),
x AS (
  SELECT *, CAST(p * (k - q) - (m - p) * q AS HUGEINT) AS c, CAST(m * k AS HUGEINT) AS sizes FROM s
  WHERE m > 0 AND p + q > 0 AND p + q < m + k),
best AS (SELECT * FROM x WHERE c <> 0 AND NOT EXISTS (
  SELECT 1 FROM x y WHERE y.t = x.t AND (y.c * y.c * x.sizes > x.c * x.c * y.sizes
                                         OR (y.c * y.c * x.sizes = x.c * x.c * y.sizes AND y.datestr < x.datestr))))
SELECT t AS testcase_uuid, datestr AS shift_day, p AS before_passed, m AS before_total, CAST(printf('%.2f', p / m * 100) AS DOUBLE) AS before_rate,
       q AS after_passed, k AS after_total, CAST(printf('%.2f', q / k * 100) AS DOUBLE) AS after_rate,
       CAST(m + k AS DOUBLE) * c * c / (CAST(m AS DOUBLE) * k * (p + q) * (m + k - p - q)) AS chi_square
FROM best
