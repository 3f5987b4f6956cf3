-- Errors (first line, numbers as '#') of each failing registered test in the window, with earlier ones counted.
WITH f AS (
  SELECT msg.testcase_uuid AS testcase_uuid, regexp_replace(split_part(msg.test_run_error_results, chr(10), 1), '[0-9]+', '#', 'g') AS error,
         CAST(datestr AS DATE) >= DATE '{as_of}' - {days} AS recent, ts, msg.stdout_uri AS stdout_uri
  FROM test_runs WHERE msg.runner = '{runner}' AND msg.status IN ('execution_failed', 'soft_fail') AND msg.test_run_error_results <> ''
    AND CAST(datestr AS DATE) <= DATE '{as_of}' AND msg.testcase_uuid <> ''
    AND msg.testcase_uuid IN (SELECT uuid FROM registry WHERE suite = '{suite}')),
n AS (SELECT *, row_number() OVER (PARTITION BY testcase_uuid, error ORDER BY ts DESC NULLS LAST, stdout_uri DESC NULLS LAST) AS rn FROM f WHERE recent),
c AS (SELECT testcase_uuid, error, count(*) FILTER (recent) AS occurrences, count(*) FILTER (NOT recent) AS earlier FROM f GROUP BY ALL)
SELECT c.*, n.ts AS last_ts, n.stdout_uri, row_number() OVER (PARTITION BY c.testcase_uuid ORDER BY occurrences DESC, c.error) AS error_rank
FROM c JOIN n ON n.testcase_uuid = c.testcase_uuid AND n.error = c.error AND n.rn = 1
