-- Failure-report counts per suite and failed action over the trailing window.
SELECT suite, action_failure, CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT test_uri) AS BIGINT) AS tests,
  CAST(count(DISTINCT city_id) AS BIGINT) AS cities
FROM failure_report
WHERE TRY_CAST(datestr AS DATE) > DATE '{as_of}' - {days} AND TRY_CAST(datestr AS DATE) <= DATE '{as_of}'
GROUP BY suite, action_failure
