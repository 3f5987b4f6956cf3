-- Per suite test URI seen by both CI and probes: both pass rates and their difference.
WITH ci AS (SELECT test_uri, CAST(sum(passed) AS BIGINT) AS ci_passed, CAST(sum(total) AS BIGINT) AS ci_total FROM (@@run_reliability@@) GROUP BY test_uri),
pr AS (SELECT test_uri, passed_count AS probe_passed, total_count AS probe_total, pass_rate AS probe_pass_rate FROM (@@probe_reliability@@)),
j AS (SELECT ci.test_uri, ci_passed, ci_total, CAST(printf('%.2f', ci_passed::DOUBLE / ci_total * 100) AS DOUBLE) AS ci_pass_rate,
        probe_passed, probe_total, probe_pass_rate FROM ci JOIN pr ON ci.test_uri = pr.test_uri)
SELECT *, CAST(printf('%.2f', probe_pass_rate - ci_pass_rate) AS DOUBLE) + 0.0 AS gap FROM j
