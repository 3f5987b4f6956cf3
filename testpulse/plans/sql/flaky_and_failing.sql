-- Registered versions both flagged unsound and failing in the same trailing window.
WITH u AS (@@unsound_tests@@), f AS (@@failing_tests@@)
SELECT u.testcase_uuid, u.test_uri, u.avg_reliability, u.reliability_bucket, f.failed_count, f.status
FROM u JOIN f ON u.testcase_uuid = f.testcase_uuid
