WITH v AS (SELECT upload_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM upload_bodies),
ok AS (SELECT upload_id, j ->> '$.userid' AS userid, j ->> '$.filename' AS filename,
              CASE WHEN json_type(j, '$.payload') <> 'NULL' THEN j ->> '$.payload' END AS payload
       FROM v WHERE j IS NOT NULL AND json_type(j, '$.userid') = 'VARCHAR' AND json_type(j, '$.filename') = 'VARCHAR')
SELECT name, userid, filename, payload, upload_id FROM (
  SELECT *, userid || '_' || filename AS name, row_number() OVER (PARTITION BY userid || '_' || filename ORDER BY upload_id DESC) AS rn FROM ok
) WHERE rn = 1
