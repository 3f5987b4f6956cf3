-- Per test URI, the change-log rows with its greatest update time within the longer horizon.
WITH c AS (
  SELECT msg.uri AS uri, msg.uuid AS uuid, msg.asset_uuid AS asset_uuid, msg.updated_on AS updated_on, datestr FROM test_cases
  WHERE TRY_CAST(datestr AS DATE) > DATE '{as_of}' - {active_horizon} AND TRY_CAST(datestr AS DATE) <= DATE '{as_of}'),
m AS (SELECT uri, max(updated_on) AS mu FROM c WHERE uri IS NOT NULL GROUP BY uri)
SELECT c.uri, c.uuid, c.asset_uuid, c.updated_on, c.datestr FROM c JOIN m ON c.uri = m.uri AND c.updated_on = m.mu
