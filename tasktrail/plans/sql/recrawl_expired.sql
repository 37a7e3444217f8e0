-- Admission chains per (task, url_key): the first request, then the first at least 30 days later, and so on.
WITH RECURSIVE a AS ({{accepted_requests}}),
chain AS (
  SELECT task, url_key, min({'t': arrived_at, 's': seq}) AS last FROM a GROUP BY task, url_key
  UNION ALL
  SELECT c.task, c.url_key, min({'t': a.arrived_at, 's': a.seq})
  FROM chain c JOIN a ON a.task = c.task AND a.url_key = c.url_key
   AND a.arrived_at >= c.last.t + INTERVAL 30 DAY
  GROUP BY c.task, c.url_key
)
SELECT a.task, a.url_key, a.seq, a.arrived_at, a.url, a.depth, a."user"
FROM a JOIN (SELECT DISTINCT task, url_key, last.s AS seq FROM chain) c USING (task, url_key, seq)
