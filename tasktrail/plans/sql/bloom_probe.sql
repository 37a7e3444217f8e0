-- Request keys probed against a filter built from the polled activity keys (m = 9,585,059, k = 6).
WITH fk AS (SELECT DISTINCT task || '|' || split_part(url, '#', 1) AS key FROM ({{activity_poll_stream}})),
fpos AS (SELECT DISTINCT ((('0x' || substr(md5(key), 1, 8))::BIGINT + i * ('0x' || substr(md5(key), 9, 8))::BIGINT) % 9585059) AS pos
         FROM fk, range(6) t(i)),
pk AS (SELECT DISTINCT task || '|' || url_key AS key FROM ({{accepted_requests}})),
ppos AS (SELECT key, ((('0x' || substr(md5(key), 1, 8))::BIGINT + i * ('0x' || substr(md5(key), 9, 8))::BIGINT) % 9585059) AS pos
         FROM pk, range(6) t(i))
SELECT key AS probe_key, bool_and(f.pos IS NOT NULL) AS present
FROM ppos LEFT JOIN fpos f USING (pos) GROUP BY key
