-- One row per element of data[] in bodies that are JSON objects with a list data; fields typed by their JSON type.
WITH r AS (SELECT response_id, body FROM activity_responses
           WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
e AS (SELECT response_id, body, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos FROM r),
x AS (SELECT response_id, pos, json_extract(body, '$.data[' || pos || '].data') AS d FROM e),
t AS (SELECT *, json_type(d, '$.TaskName') = 'ARRAY'
                AND len(list_filter(json_type(d, '$.TaskName[*]'), lambda x: x <> 'VARCHAR')) = 0 AS is_list FROM x)
SELECT response_id, pos::INTEGER AS pos,
       CASE WHEN json_type(d, '$.ProjId') = 'VARCHAR' THEN d ->> '$.ProjId' END AS proj_id,
       CASE WHEN json_type(d, '$.EvtTime') IN ('BIGINT', 'UBIGINT') THEN (d ->> '$.EvtTime')::BIGINT END AS evt_time,
       CASE WHEN json_type(d, '$.WebURL') = 'VARCHAR' THEN d ->> '$.WebURL' END AS web_url,
       CASE WHEN coalesce(is_list, false) THEN coalesce(json_extract_string(d, '$.TaskName[*]'), []::VARCHAR[]) END AS task_names,
       CASE WHEN json_type(d, '$.UserId') = 'VARCHAR' THEN d ->> '$.UserId' END AS user_id,
       coalesce(is_list, false) AS task_is_list
FROM t
