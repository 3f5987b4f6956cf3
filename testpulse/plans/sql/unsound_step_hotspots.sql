-- Per registered suite, the ten failed steps most often seen in runs flagged unsound.
WITH reg AS (SELECT DISTINCT suite, uuid FROM registry),
f AS (
  SELECT msg.testcase_uuid AS uuid, coalesce(msg.test_stability_type = '{unsound}', false) AS u, msg.test_scopes AS scopes
  FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{as_of}' - {days} AND DATE '{as_of}'
    AND msg.runner = '{runner}' AND msg.status IN ('execution_failed', 'soft_fail')
    AND msg.testcase_uuid IS NOT NULL AND msg.testcase_uuid <> '' AND msg.test_scopes IS NOT NULL),
acts AS (
  SELECT uuid, u, unnest(list_transform(
           list_filter(string_split(scopes, chr(2)), lambda e: starts_with(e, 'FAIL' || chr(3) || 'test://')),
           lambda e: regexp_extract(split_part(e, chr(3), 2), '([^/]*)$', 1))) AS action FROM f),
agg AS (
  SELECT reg.suite, a.action, CAST(count(*) AS BIGINT) AS failures, CAST(count(*) FILTER (WHERE a.u) AS BIGINT) AS unsound_failures,
    CAST(count(DISTINCT a.uuid) FILTER (WHERE a.u) AS BIGINT) AS tests
  FROM acts a JOIN reg ON a.uuid = reg.uuid GROUP BY 1, 2 HAVING count(*) FILTER (WHERE a.u) > 0),
r AS (SELECT *, CAST(printf('%.2f', unsound_failures::DOUBLE / failures * 100) AS DOUBLE) AS unsound_share,
        CAST(row_number() OVER (PARTITION BY suite ORDER BY unsound_failures DESC, failures DESC, action) AS INTEGER) AS rank FROM agg)
SELECT suite, rank, action, unsound_failures, failures, unsound_share, tests FROM r WHERE rank <= 10
