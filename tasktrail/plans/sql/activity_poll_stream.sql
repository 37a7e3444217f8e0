SELECT response_id, pos, url, depth, task, "user", url || ' ' || depth || ' ' || task || ' ' || "user" AS line
FROM ({{activity_requests}}) JOIN ({{activity_events}}) USING (response_id, pos)
WHERE proj_id = 'journaling-chrome' AND evt_time IS NOT NULL
