WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
                               FROM page_snapshots) WHERE rn = 1),
k AS (SELECT DISTINCT url_key FROM ({{accepted_requests}}))
SELECT k.url_key, l.snapshot_id,
       CASE WHEN l.snapshot_id IS NULL THEN 'missing'
            WHEN l.http_status = 200 AND l.html IS NOT NULL THEN 'ok'
            WHEN l.http_status IS NULL THEN 'timeout'
            ELSE 'http_' || l.http_status END AS status
FROM k LEFT JOIN latest l ON l.url = k.url_key
