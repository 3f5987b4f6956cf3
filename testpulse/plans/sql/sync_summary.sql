-- One-row account of a registry sync for one suite.
WITH d AS (@@discover_tests@@),
known AS (SELECT DISTINCT uri FROM registry WHERE suite = '{suite}')
SELECT '{suite}' AS suite,
  (SELECT CAST(count(*) AS BIGINT) FROM known) AS existing_uris,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT uuid, uri FROM d)) AS discovered,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT uuid, uri FROM d) WHERE uri NOT IN (SELECT uri FROM known)) AS added
