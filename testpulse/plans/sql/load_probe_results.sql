-- The probe log flattened with parent test URI, normalised city and pass flag.
SELECT CAST(datestr AS DATE) AS day, datestr, msg.starttime AS starttime, msg.traitsmap.test AS test,
  regexp_replace(msg.traitsmap.test, '/[^/]+$', '') AS test_uri, msg.traitsmap.city AS city,
  CASE WHEN msg.traitsmap.city IS NULL OR msg.traitsmap.city = '' THEN 'unknown' ELSE msg.traitsmap.city END AS city_key,
  msg.traitsmap.result AS result, coalesce(msg.traitsmap.result = 'true', false) AS passed
FROM probe_results WHERE length(datestr) = 10 AND try_strptime(datestr, '%Y-%m-%d') IS NOT NULL
