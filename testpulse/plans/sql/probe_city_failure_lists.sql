-- Per registered test URI of one suite: its failing cities as one list, most failures first.
WITH reg AS (SELECT DISTINCT uri FROM registry WHERE suite = '{suite}'),
p AS (
  SELECT regexp_replace(msg.traitsmap.test, '/[^/]+$', '') AS test_uri,
         CASE WHEN msg.traitsmap.city IS NULL OR msg.traitsmap.city = '' THEN 'unknown' ELSE msg.traitsmap.city END AS city,
         coalesce(msg.traitsmap.result = 'true', false) AS passed
  FROM probe_results WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'),
agg AS (
  SELECT test_uri, city, CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed_count, CAST(count(*) AS BIGINT) AS total_count
  FROM p WHERE test_uri IN (SELECT uri FROM reg) GROUP BY test_uri, city)
SELECT test_uri, CAST(sum(total_count) AS BIGINT) AS total_count,
  coalesce(list(struct_pack(city := city, failed_count := failed_count, total_count := total_count,
                            failure_rate := CAST(printf('%.2f', failed_count::DOUBLE / total_count * 100) AS DOUBLE))
                ORDER BY failed_count DESC, city) FILTER (WHERE failed_count > 0), []) AS city_failures
FROM agg GROUP BY test_uri
