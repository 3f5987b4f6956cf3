-- Runs of failures between two passes of a city that hit three registered tests or more.
WITH p AS (
  SELECT coalesce(nullif(msg.traitsmap.city, ''), 'unknown') AS city, msg.starttime AS t, regexp_replace(msg.traitsmap.test, '/[^/]+$', '', 's') AS uri,
         coalesce(msg.traitsmap.result = 'true', false) AS ok
  FROM probe_results WHERE msg.starttime IS NOT NULL),
r AS (SELECT * FROM p WHERE uri IN (SELECT uri FROM registry)),
f AS (
  SELECT city, t, uri, (SELECT max(t) FROM r b WHERE b.ok AND b.city = a.city AND b.t <= a.t) AS since,
         (SELECT min(t) FROM r b WHERE b.ok AND b.city = a.city AND b.t >= a.t) AS recovered FROM r a WHERE NOT ok)
SELECT city, min(t) AS started, max(t) AS last_failure, recovered, count(*) AS failures, count(DISTINCT uri) AS tests
FROM f WHERE since IS NULL OR since < t GROUP BY city, since, recovered HAVING count(DISTINCT uri) >= 3
