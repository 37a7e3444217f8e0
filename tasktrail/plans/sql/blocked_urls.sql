SELECT response_id, pos, proj_id, evt_time, web_url, task_names, user_id FROM ({{activity_unblocked}})
