-- Story issues under suite epics with project, status, labels text and test URI field.
WITH se AS (@@story_epics@@)
SELECT se.epic_name AS suite, i.issue_id, i.issue_key, i.status, p.project_name,
  array_to_string(i.labels, ',') AS labels_text, f.field_value AS test_uri
FROM issues i JOIN se ON i.issue_id = se.story_id
JOIN projects p ON i.project_id = p.project_id
JOIN issue_fields f ON f.issue_id = i.issue_id AND f.field_name = '{uri_field}'
