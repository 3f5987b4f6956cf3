-- The test URI attribute of tracker issues, one row per stored value.
SELECT issue_id, field_value AS test_uri FROM issue_fields WHERE field_name = '{uri_field}'
