-- Per registered suite, the ten test steps that failed most often in the trailing window.
WITH reg AS (SELECT DISTINCT suite, uuid FROM registry),
f AS (
  SELECT msg.testcase_uuid AS uuid, msg.test_scopes AS scopes FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{as_of}' - {days} AND DATE '{as_of}'
    AND msg.runner = '{runner}' AND msg.status IN ('execution_failed', 'soft_fail')
    AND msg.testcase_uuid IS NOT NULL AND msg.testcase_uuid <> '' AND msg.test_scopes IS NOT NULL),
acts AS (
  SELECT uuid, unnest(list_transform(
           list_filter(string_split(scopes, chr(2)), lambda e: starts_with(e, 'FAIL' || chr(3) || 'test://')),
           lambda e: regexp_extract(split_part(e, chr(3), 2), '([^/]*)$', 1))) AS action FROM f),
agg AS (
  SELECT reg.suite, a.action, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT a.uuid) AS BIGINT) AS tests
  FROM acts a JOIN reg ON a.uuid = reg.uuid GROUP BY reg.suite, a.action),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY suite ORDER BY occurrences DESC, action) AS INTEGER) AS rank FROM agg)
SELECT suite, rank, action, occurrences, tests FROM ranked WHERE rank <= 10
