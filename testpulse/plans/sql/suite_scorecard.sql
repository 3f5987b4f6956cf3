-- One row per registered suite: CI and probe pass rates, unsound and failing test counts.
WITH suites AS (SELECT DISTINCT suite FROM registry),
reg AS (SELECT DISTINCT suite, uuid FROM registry),
ci AS (SELECT suite, count(*) AS ci_tests, sum(passed) AS ci_passed, sum(total) AS ci_total FROM (@@all_suites_run_reliability@@) GROUP BY suite),
pr AS (SELECT suite, count(*) AS probe_tests, sum(passed_count) AS pp, sum(total_count) AS pt FROM (@@all_suites_probe_reliability@@) GROUP BY suite),
un_uuids AS (
  SELECT DISTINCT msg.testcase_uuid AS uuid FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{as_of}' - {days} AND DATE '{as_of}'
    AND msg.runner = '{runner}' AND msg.status IN ('passed', 'execution_failed', 'soft_fail') AND msg.test_stability_type = '{unsound}'),
fa_uuids AS (
  SELECT DISTINCT msg.testcase_uuid AS uuid FROM test_runs
  WHERE TRY_CAST(datestr AS DATE) BETWEEN DATE '{as_of}' - {days} AND DATE '{as_of}'
    AND msg.runner = '{runner}' AND msg.status IN ('execution_failed', 'soft_fail') AND msg.testcase_uuid <> ''),
un AS (SELECT reg.suite, count(*) AS n FROM reg JOIN un_uuids u ON reg.uuid = u.uuid GROUP BY reg.suite),
fa AS (SELECT reg.suite, count(*) AS n FROM reg JOIN fa_uuids u ON reg.uuid = u.uuid GROUP BY reg.suite)
SELECT s.suite,
  CAST(coalesce(ci.ci_tests, 0) AS BIGINT) AS ci_tests, CAST(coalesce(ci.ci_passed, 0) AS BIGINT) AS ci_passed,
  CAST(coalesce(ci.ci_total, 0) AS BIGINT) AS ci_total,
  CASE WHEN coalesce(ci.ci_total, 0) = 0 THEN NULL ELSE CAST(printf('%.2f', ci.ci_passed::DOUBLE / ci.ci_total * 100) AS DOUBLE) END AS ci_pass_rate,
  CAST(coalesce(pr.probe_tests, 0) AS BIGINT) AS probe_tests,
  CASE WHEN coalesce(pr.pt, 0) = 0 THEN NULL ELSE CAST(printf('%.2f', pr.pp::DOUBLE / pr.pt * 100) AS DOUBLE) END AS probe_pass_rate,
  CAST(coalesce(un.n, 0) AS BIGINT) AS unsound_tests, CAST(coalesce(fa.n, 0) AS BIGINT) AS failing_tests
FROM suites s LEFT JOIN ci ON s.suite = ci.suite LEFT JOIN pr ON s.suite = pr.suite
LEFT JOIN un ON s.suite = un.suite LEFT JOIN fa ON s.suite = fa.suite
