SELECT response_id, pos, proj_id, evt_time, web_url, task_names, user_id FROM ({{activity_events}})
WHERE proj_id = 'journaling-chrome' AND evt_time BETWEEN 1769904000000 AND 1772323200000
