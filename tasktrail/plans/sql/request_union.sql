SELECT 'activity' AS source, response_id AS src_id, pos, url, depth, task, "user" FROM ({{activity_requests}})
UNION ALL SELECT 'form', sub_id, 0, url, depth, task, "user" FROM ({{submission_requests}})
UNION ALL SELECT 'line', seq, 0, url, depth, task, "user" FROM ({{accepted_requests}})
