-- Every stability type in the run log with its two display words.
SELECT st AS test_stability_type,
  CASE WHEN st IS NULL OR st = '' THEN '-' WHEN contains(st, 'UNSOUND') THEN 'UNSOUND' WHEN contains(st, 'STABLE') THEN 'STABLE'
       ELSE regexp_extract(st, '([^_]*)$', 1) END AS failing_label,
  CASE WHEN st IS NULL OR st = '' THEN '-' ELSE regexp_extract(st, '([^_]*)$', 1) END AS unsound_label,
  CAST(count(*) AS BIGINT) AS runs
FROM (SELECT msg.test_stability_type AS st FROM test_runs) GROUP BY st
