-- Per full probe URI of active suite tests: pass rate in whole percents, future days excluded.
WITH active AS (
  SELECT DISTINCT test_uri FROM (@@suite_members@@)
  WHERE suite = '{suite}' AND status = 'Closed' AND labels_text IS NOT NULL
    AND labels_text NOT LIKE '%offboarded%' AND labels_text NOT LIKE '%Blocked%' AND test_uri IS NOT NULL),
p AS (
  SELECT msg.traitsmap.test AS tc, coalesce(msg.traitsmap.result = 'true', false) AS passed FROM probe_results
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}' AND TRY_CAST(datestr AS DATE) <= DATE '{as_of}'
    AND regexp_replace(msg.traitsmap.test, '/[^/]+$', '') IN (SELECT test_uri FROM active)),
agg AS (SELECT tc, CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed_count, CAST(count(*) AS BIGINT) AS total_count FROM p GROUP BY tc),
r AS (SELECT *, CAST((200 * passed_count + total_count) // (2 * total_count) AS DOUBLE) AS pass_rate FROM agg)
SELECT tc, pass_rate, passed_count, total_count,
  CASE WHEN pass_rate > 95 THEN '>95%' WHEN pass_rate >= 90 THEN '90-95%' WHEN pass_rate >= 80 THEN '80-90%' ELSE '<80%' END AS reliability_bucket
FROM r
