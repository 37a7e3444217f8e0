SELECT response_id, pos, web_url AS url, 3 AS depth, array_to_string(task_names, '_') AS task, user_id AS "user"
FROM ({{activity_unblocked}}) WHERE task_is_list AND user_id IS NOT NULL
