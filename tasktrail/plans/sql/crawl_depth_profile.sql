WITH fetched AS (SELECT url FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
                                  FROM page_snapshots) WHERE rn = 1 AND http_status = 200 AND html IS NOT NULL)
SELECT depth_left, count(*) AS pairs FROM ({{crawl_reach}}) WHERE url_key IN (SELECT url FROM fetched) GROUP BY depth_left
