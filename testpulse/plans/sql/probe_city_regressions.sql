-- Per registered suite and city: weeks whose probe failure rate rose 10 points or more over the week before.
WITH reg AS (SELECT DISTINCT suite, uri FROM registry),
p AS (
  SELECT regexp_replace(msg.traitsmap.test, '/[^/]+$', '') AS test_uri,
         CASE WHEN msg.traitsmap.city IS NULL OR msg.traitsmap.city = '' THEN 'unknown' ELSE msg.traitsmap.city END AS city,
         TRY_CAST(datestr AS DATE) AS d, coalesce(msg.traitsmap.result = 'true', false) AS passed
  FROM probe_results WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{history_start}' AND DATE '{history_end}'),
w AS (
  SELECT reg.suite, p.city, CAST(p.d - CAST(isodow(p.d) - 1 AS INTEGER) AS DATE) AS week_start,
    CAST(count(*) AS BIGINT) AS probes, CAST(count(*) FILTER (WHERE NOT p.passed) AS BIGINT) AS failures
  FROM p JOIN reg ON p.test_uri = reg.uri GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(printf('%.2f', failures::DOUBLE / probes * 100) AS DOUBLE) AS failure_rate FROM w),
j AS (
  SELECT cur.suite, cur.city, cur.week_start, cur.probes, cur.failures, prev.failure_rate AS prev_failure_rate, cur.failure_rate,
    CAST(printf('%.2f', cur.failure_rate - prev.failure_rate) AS DOUBLE) + 0.0 AS rise
  FROM r cur JOIN r prev ON cur.suite = prev.suite AND cur.city = prev.city AND cur.week_start = prev.week_start + 7)
SELECT * FROM j WHERE rise >= 10
