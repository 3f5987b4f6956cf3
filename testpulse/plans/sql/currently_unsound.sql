-- Suite tests whose latest gated run is unsound and lies in the trailing window.
WITH known_runs AS (
  SELECT msg, ts, TRY_CAST(datestr AS DATE) AS day FROM test_runs WHERE TRY_CAST(datestr AS DATE) <= DATE '{as_of}'),
at_latest_gate AS (
  SELECT msg, day FROM known_runs
  QUALIFY ts = max(ts) FILTER (WHERE msg.runner = '{runner}' AND day >= DATE '{floor}') OVER (PARTITION BY msg.testcase_uuid)),
flagged AS (
  SELECT DISTINCT msg.testcase_uuid AS version, msg.test_stability_type AS test_stability_type, msg.reliability_pct AS reliability_pct
  FROM at_latest_gate WHERE day > DATE '{as_of}' - {days} AND msg.test_stability_type = '{unsound}'),
current_versions AS (
  SELECT msg.uuid AS version, msg.uri AS uri, msg.asset_uuid AS asset_uuid FROM test_cases
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{as_of}' - {horizon} + 1 AND DATE '{as_of}' AND starts_with(msg.uri, 'test')
  QUALIFY datestr = max(datestr) OVER (PARTITION BY msg.uri)),
suite_versions AS (
  SELECT version, uri FROM current_versions WHERE uri IN (SELECT test_uri FROM (@@suite_members@@) WHERE suite = '{suite}'))
SELECT DISTINCT uri, asset_uuid, test_stability_type, reliability_pct
FROM flagged JOIN suite_versions USING (version) JOIN (SELECT DISTINCT version, asset_uuid FROM current_versions) USING (version)
