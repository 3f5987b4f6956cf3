-- Per test URI, the distinct versions of its newest day within the catalogue horizon.
WITH c AS (
  SELECT msg.uri AS uri, msg.uuid AS uuid, msg.asset_uuid AS asset_uuid, datestr FROM test_cases
  WHERE TRY_CAST(datestr AS DATE) > DATE '{as_of}' - {horizon} AND TRY_CAST(datestr AS DATE) <= DATE '{as_of}'),
r AS (SELECT *, rank() OVER (PARTITION BY uri ORDER BY datestr DESC) AS rnk FROM c)
SELECT DISTINCT uri, uuid, asset_uuid, datestr FROM r WHERE rnk = 1
