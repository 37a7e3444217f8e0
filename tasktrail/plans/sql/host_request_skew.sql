WITH a AS ({{accepted_requests}})
SELECT lower(regexp_extract(url_key, '://([^/?#]*)', 1)) AS host, count(*) AS requests,
       count(DISTINCT task) AS tasks, count(*) / (SELECT count(*) FROM a) AS share
FROM a GROUP BY 1
