-- Active suite stories matched exactly to their newest versions by update time.
WITH active AS (
  SELECT DISTINCT test_uri FROM (@@suite_members@@)
  WHERE suite = '{suite}' AND status = 'Closed' AND labels_text IS NOT NULL
    AND labels_text NOT LIKE '%offboarded%' AND labels_text NOT LIKE '%Blocked%' AND test_uri IS NOT NULL)
SELECT uuid, uri FROM (@@latest_case_versions@@) WHERE uri IN (SELECT test_uri FROM active)
