-- Registry entries whose version id is no longer a current version of their URI.
WITH cur AS (@@current_test_cases@@),
e AS (SELECT DISTINCT suite, uri, uuid FROM registry)
SELECT e.suite, e.uri, e.uuid,
  EXISTS (SELECT 1 FROM cur WHERE lower(cur.uri) = lower(e.uri)) AS uri_has_current
FROM e
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.uuid = e.uuid AND lower(cur.uri) = lower(e.uri))
