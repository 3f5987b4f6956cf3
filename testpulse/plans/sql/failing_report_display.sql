-- Failing-tests report with display columns.
SELECT testcase_uuid, uri, failed_count, test_stability_type, position,
  regexp_extract(uri, '([^/]*)$', 1) AS name,
  CASE WHEN test_stability_type IS NULL OR test_stability_type = '' THEN '-'
       WHEN contains(test_stability_type, 'UNSOUND') THEN 'UNSOUND'
       WHEN contains(test_stability_type, 'STABLE') THEN 'STABLE'
       ELSE regexp_extract(test_stability_type, '([^_]*)$', 1) END AS stability_label,
  '{analytics_base}' || replace(url_encode(uri), '%2F', '/') AS detail_link
FROM (@@failing_tests@@)
