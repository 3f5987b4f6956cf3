-- Per suite: URIs discovered, registered, missing from the registry and orphaned in it.
WITH sm AS (@@suite_members@@),
members AS (SELECT DISTINCT suite, test_uri FROM sm WHERE test_uri IS NOT NULL),
cur AS (SELECT DISTINCT uuid, uri FROM (@@current_test_cases@@) WHERE uuid IS NOT NULL),
d AS (SELECT DISTINCT m.suite, m.test_uri AS uri FROM members m JOIN cur ON lower(m.test_uri) = lower(cur.uri)),
r AS (SELECT DISTINCT suite, uri FROM registry),
suites AS (SELECT field_value AS suite FROM issue_fields WHERE field_name = '{epic_field}' AND field_value IS NOT NULL
           UNION SELECT suite FROM registry)
SELECT s.suite,
  (SELECT CAST(count(*) AS BIGINT) FROM d WHERE d.suite = s.suite) AS discovered,
  (SELECT CAST(count(*) AS BIGINT) FROM r WHERE r.suite = s.suite) AS registered,
  (SELECT CAST(count(*) AS BIGINT) FROM d WHERE d.suite = s.suite AND NOT EXISTS (SELECT 1 FROM r WHERE r.suite = d.suite AND r.uri = d.uri)) AS missing,
  (SELECT CAST(count(*) AS BIGINT) FROM r WHERE r.suite = s.suite AND NOT EXISTS (SELECT 1 FROM d WHERE d.suite = r.suite AND d.uri = r.uri)) AS orphaned
FROM suites s
