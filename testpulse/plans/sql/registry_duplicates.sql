-- Registered URIs carrying more than one version id within a suite.
SELECT suite, uri, CAST(count(DISTINCT uuid) AS BIGINT) AS uuid_count, list_sort(list(DISTINCT uuid)) AS uuids, CAST(count(*) AS BIGINT) AS row_count
FROM registry GROUP BY suite, uri HAVING count(DISTINCT uuid) >= 2
