-- Issues counted as active tests: closed, with no blocked or offboarded label.
SELECT issue_id, issue_key, array_to_string(labels, ',') AS labels_text
FROM issues
WHERE status = 'Closed' AND labels IS NOT NULL
  AND array_to_string(labels, ',') NOT LIKE '%offboarded%' AND array_to_string(labels, ',') NOT LIKE '%Blocked%'
