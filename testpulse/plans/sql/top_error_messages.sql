-- Per suite, the five most frequent error headlines in the failure report.
WITH h AS (SELECT suite, split_part(error_message, chr(10), 1) AS headline, test_uri FROM failure_report WHERE error_message IS NOT NULL),
agg AS (SELECT suite, headline, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT test_uri) AS BIGINT) AS tests FROM h GROUP BY suite, headline),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY suite ORDER BY occurrences DESC, headline) AS INTEGER) AS rank FROM agg)
SELECT suite, rank, headline, occurrences, tests FROM r WHERE rank <= 5
