SELECT response_id, pos, proj_id, evt_time, web_url, task_names, user_id FROM ({{activity_events}})
WHERE web_url IS NOT NULL AND task_is_list
