-- Each story linked from an epic, with the epic's name.
WITH l AS (SELECT DISTINCT source_issue_id, destination_issue_id FROM issue_links WHERE link_name = '{link_name}'),
e AS (SELECT issue_id, field_value AS epic_name FROM issue_fields WHERE field_name = '{epic_field}')
SELECT DISTINCT l.destination_issue_id AS story_id, e.epic_name FROM l JOIN e ON l.source_issue_id = e.issue_id
