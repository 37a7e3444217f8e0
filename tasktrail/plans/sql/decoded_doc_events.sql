-- File events decoded as strict JSON objects with string filename and task.
WITH d AS (SELECT DISTINCT ON (seq) seq, arrived_at, body FROM file_events),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM d),
r AS (SELECT *, CASE WHEN j IS NULL THEN 'json'
                     WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
                     WHEN json_type(j, '$.filename') IS DISTINCT FROM 'VARCHAR' THEN 'no_filename'
                     WHEN json_type(j, '$.task') IS DISTINCT FROM 'VARCHAR' THEN 'no_task' END AS reason FROM v)
SELECT seq, arrived_at,
       CASE WHEN reason IS NULL THEN j ->> '$.filename' END AS filename,
       CASE WHEN reason IS NULL THEN j ->> '$.task' END AS task,
       CASE WHEN reason IS NULL AND json_type(j, '$.user') <> 'NULL' THEN j ->> '$.user' END AS "user",
       CASE WHEN reason IS NULL AND json_type(j, '$.content') <> 'NULL' THEN j ->> '$.content' END AS content,
       reason
FROM r
