SELECT sub_id, line FROM ({{submission_requests}})
WHERE NOT contains(url, ' ') AND NOT contains(task, ' ') AND NOT contains("user", ' ') AND url <> '' AND "user" <> ''
