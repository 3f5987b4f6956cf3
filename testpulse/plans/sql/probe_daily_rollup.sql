-- Probe pass and total counts per arrival day, full probe URI and raw city.
SELECT datestr, msg.traitsmap.test AS test, msg.traitsmap.city AS city,
  CAST(count(*) FILTER (WHERE msg.traitsmap.result = 'true') AS BIGINT) AS passed_count, CAST(count(*) AS BIGINT) AS total_count
FROM probe_results WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY datestr, msg.traitsmap.test, msg.traitsmap.city
