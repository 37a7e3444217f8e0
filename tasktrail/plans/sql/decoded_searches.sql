WITH s AS (SELECT request_id, args, string_split(rtrim(args, '~'), '~') AS f FROM search_requests)
SELECT request_id,
       CASE WHEN len(f) >= 2 THEN f[1] END AS query,
       CASE WHEN len(f) >= 2 THEN f[2] END AS task,
       CASE WHEN len(f) >= 2 THEN split_part(f[1], ' ', 1) END AS first_word,
       CASE WHEN args IS NULL OR len(f) < 2 THEN 'no_task' END AS reason
FROM s
