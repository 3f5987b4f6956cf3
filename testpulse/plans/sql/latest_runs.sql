-- Run rows at the time of each version's newest gated run, whatever their runner.
WITH m AS (
  SELECT msg.testcase_uuid AS uuid, max(ts) AS mts FROM test_runs
  WHERE msg.runner = '{runner}' AND TRY_CAST(datestr AS DATE) >= DATE '{floor}' AND msg.testcase_uuid IS NOT NULL
  GROUP BY 1)
SELECT t.msg.testcase_uuid AS testcase_uuid, t.ts, t.datestr, t.msg.runner AS runner, t.msg.status AS status,
  t.msg.test_stability_type AS test_stability_type, t.msg.reliability_pct AS reliability_pct
FROM test_runs t JOIN m ON t.msg.testcase_uuid = m.uuid AND t.ts = m.mts
