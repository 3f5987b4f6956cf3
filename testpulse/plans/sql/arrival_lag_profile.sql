-- How many days after the event CI runs and probe results arrive.
WITH l AS (
  SELECT 'test_runs' AS source, CAST(TRY_CAST(datestr AS DATE) - CAST(ts AS DATE) AS INTEGER) AS lag_days FROM test_runs WHERE ts IS NOT NULL
  UNION ALL
  SELECT 'probe_results', CAST(TRY_CAST(datestr AS DATE) - CAST(msg.starttime AS DATE) AS INTEGER) FROM probe_results WHERE msg.starttime IS NOT NULL),
c AS (SELECT source, lag_days, count(*) AS rows FROM l GROUP BY source, lag_days)
SELECT source, lag_days, CAST(rows AS BIGINT) AS rows,
  CAST(printf('%.2f', rows::DOUBLE / sum(rows) OVER (PARTITION BY source) * 100) AS DOUBLE) AS share FROM c
