-- Test URIs that probes exercise but no suite has registered.
WITH p AS (
  SELECT datestr, regexp_replace(msg.traitsmap.test, '/[^/]+$', '') AS test_uri, coalesce(msg.traitsmap.result = 'true', false) AS passed
  FROM probe_results
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{history_start}' AND DATE '{history_end}' AND msg.traitsmap.test IS NOT NULL)
SELECT test_uri, CAST(count(*) AS BIGINT) AS probes, CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failures, max(datestr) AS last_day
FROM p WHERE test_uri NOT IN (SELECT uri FROM registry) GROUP BY test_uri
