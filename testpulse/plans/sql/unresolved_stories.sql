-- Suite stories whose test URI matches no current version, even ignoring case.
WITH members AS (SELECT issue_id, issue_key, test_uri FROM (@@suite_members@@) WHERE suite = '{suite}' AND test_uri IS NOT NULL),
cur AS (SELECT DISTINCT lower(uri) AS lu FROM (@@current_test_cases@@) WHERE uuid IS NOT NULL AND uri IS NOT NULL)
SELECT DISTINCT issue_id, issue_key, test_uri FROM members WHERE lower(test_uri) NOT IN (SELECT lu FROM cur)
