-- Anchors of the latest fetched snapshot of each URL, resolved against the page URL.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
                               FROM page_snapshots) WHERE rn = 1 AND http_status = 200 AND html IS NOT NULL),
raw AS (SELECT snapshot_id, url, regexp_extract_all(html, '<a\s[^>]*?href="([^"]*)"', 1) AS hrefs FROM latest),
e AS (SELECT snapshot_id, url, unnest(range(len(hrefs))) AS pos, hrefs FROM raw),
h AS (SELECT snapshot_id, url, pos, replace(replace(replace(replace(hrefs[pos + 1], '&quot;', '"'), '&lt;', '<'),
                                                  '&gt;', '>'), '&amp;', '&') AS href FROM e),
r AS (SELECT snapshot_id, url, pos,
             CASE WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN href
                  WHEN href LIKE '/%' THEN regexp_extract(url, '^([A-Za-z]+://[^/?#]*)', 1) || href
                  ELSE href END AS dst_url FROM h)
SELECT r.snapshot_id AS src_snapshot_id, r.pos::INTEGER AS pos, r.url AS src_url, r.dst_url,
       split_part(r.dst_url, '#', 1) AS dst_key,
       split_part(r.dst_url, '#', 1) IN (SELECT url FROM latest) AS dst_fetched
FROM r
