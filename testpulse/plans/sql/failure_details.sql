-- Row-level failures of one suite from the flat failure report over a trailing window.
SELECT datestr, test_uri, city_id, city_name, action_failure, error_message, error_assertions, run_status, stdout_uri, stderr_uri
FROM failure_report
WHERE suite = '{lob}' AND TRY_CAST(datestr AS DATE) > DATE '{as_of}' - {days} AND TRY_CAST(datestr AS DATE) <= DATE '{as_of}'
