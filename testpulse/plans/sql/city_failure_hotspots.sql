-- Per city: probe failures of one suite's registered tests over a date range.
WITH reg AS (SELECT DISTINCT uri FROM registry WHERE suite = '{suite}'),
p AS (
  SELECT regexp_replace(msg.traitsmap.test, '/[^/]+$', '') AS test_uri,
         CASE WHEN msg.traitsmap.city IS NULL OR msg.traitsmap.city = '' THEN 'unknown' ELSE msg.traitsmap.city END AS city,
         coalesce(msg.traitsmap.result = 'true', false) AS passed
  FROM probe_results WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'),
agg AS (
  SELECT city, CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed_count, CAST(count(*) AS BIGINT) AS total_count,
    CAST(count(DISTINCT test_uri) FILTER (WHERE NOT passed) AS BIGINT) AS failing_tests
  FROM p WHERE test_uri IN (SELECT uri FROM reg) GROUP BY city)
SELECT city, failed_count, total_count, CAST(printf('%.2f', failed_count::DOUBLE / total_count * 100) AS DOUBLE) AS failure_rate, failing_tests FROM agg
