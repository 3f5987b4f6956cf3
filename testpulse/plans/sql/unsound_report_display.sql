-- Unsound-tests report with display columns.
SELECT testcase_uuid, test_uri, avg_reliability, reliability_bucket, position,
  regexp_extract(test_uri, '([^/]*)$', 1) AS name,
  CASE WHEN stability_type IS NULL OR stability_type = '' THEN '-' ELSE regexp_extract(stability_type, '([^_]*)$', 1) END AS stability_label,
  CASE WHEN avg_reliability < 80 THEN 'down' WHEN avg_reliability < 90 THEN 'flat' ELSE 'up' END AS band,
  '{analytics_base}' || replace(url_encode(lower(test_uri)), '%2F', '/') AS detail_link
FROM (@@unsound_tests@@)
