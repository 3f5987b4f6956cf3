-- Probe reliability for every registered suite: one row per suite and test URI.
WITH reg AS (SELECT DISTINCT suite, uri FROM registry),
p AS (
  SELECT datestr, msg.starttime AS starttime, msg.traitsmap.test AS test,
         regexp_replace(msg.traitsmap.test, '/[^/]+$', '') AS test_uri,
         CASE WHEN msg.traitsmap.city IS NULL OR msg.traitsmap.city = '' THEN 'unknown' ELSE msg.traitsmap.city END AS city,
         coalesce(msg.traitsmap.result = 'true', false) AS passed
  FROM probe_results WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'),
agg AS (
  SELECT test_uri, CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed_count, CAST(count(*) AS BIGINT) AS total_count,
         CAST(count(DISTINCT city) FILTER (WHERE NOT passed) AS BIGINT) AS failing_cities,
         arg_max(test, (datestr, starttime, test)) AS probe_uri
  FROM p GROUP BY test_uri),
r AS (SELECT reg.suite, agg.*, CAST(printf('%.2f', passed_count::DOUBLE / total_count * 100) AS DOUBLE) AS pass_rate
      FROM agg JOIN reg ON agg.test_uri = reg.uri)
SELECT suite, test_uri, passed_count, total_count, pass_rate,
  CASE WHEN pass_rate > 95 THEN '>95%' WHEN pass_rate >= 90 THEN '90-95%' WHEN pass_rate >= 80 THEN '80-90%' ELSE '<80%' END AS reliability_bucket,
  failing_cities, probe_uri,
  CAST(row_number() OVER (PARTITION BY suite ORDER BY pass_rate, test_uri) AS INTEGER) AS position
FROM r
