-- Bucket summary of the probe reliability report: always four rows.
WITH rep AS (@@probe_reliability@@),
b AS (SELECT * FROM (VALUES ('>95%', 1), ('90-95%', 2), ('80-90%', 3), ('<80%', 4)) t(range, position)),
n AS (SELECT count(*) AS n FROM rep)
SELECT b.range, CAST(count(rep.reliability_bucket) AS BIGINT) AS count,
  CASE WHEN n.n = 0 THEN 0.0 ELSE CAST(printf('%.2f', count(rep.reliability_bucket)::DOUBLE / n.n * 100) AS DOUBLE) END AS percent,
  CAST(b.position AS INTEGER) AS position
FROM b CROSS JOIN n LEFT JOIN rep ON rep.reliability_bucket = b.range
GROUP BY b.range, b.position, n.n
