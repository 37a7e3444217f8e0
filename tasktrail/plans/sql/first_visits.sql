-- The winning request per (task, url_key): highest depth, then lowest seq, url, user.
SELECT task, url_key, url, depth, "user", seq, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY task, url_key ORDER BY depth DESC, seq, url, "user") AS rn
  FROM ({{accepted_requests}})) WHERE rn = 1
