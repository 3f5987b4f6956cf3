-- Current versions of the suite's stories, matched to the change log ignoring case.
WITH members AS (SELECT DISTINCT test_uri FROM (@@suite_members@@) WHERE suite = '{suite}' AND test_uri IS NOT NULL),
cur AS (SELECT DISTINCT uuid, uri FROM (@@current_test_cases@@) WHERE uuid IS NOT NULL)
SELECT DISTINCT cur.uuid, members.test_uri AS uri FROM members JOIN cur ON lower(members.test_uri) = lower(cur.uri)
