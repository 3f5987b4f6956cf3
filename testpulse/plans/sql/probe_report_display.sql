-- Probe reliability report with display columns.
SELECT test_uri, probe_uri, pass_rate, reliability_bucket, position,
  regexp_extract(test_uri, '([^/]*)$', 1) AS name,
  CASE reliability_bucket WHEN '>95%' THEN 'success' WHEN '90-95%' THEN 'info' WHEN '80-90%' THEN 'warning' ELSE 'danger' END AS severity,
  '{analytics_base}' || replace(url_encode(lower(test_uri)), '%2F', '/') AS detail_link,
  '{probe_base}' || replace(url_encode(probe_uri), '%2F', '/') AS probe_link
FROM (@@probe_reliability@@)
