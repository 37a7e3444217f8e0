SELECT request_id, 0 AS variant, first_word AS query, task FROM ({{accepted_searches}})
UNION ALL
SELECT r.request_id, s.pos + 1, s.suggestion, r.task
FROM ({{accepted_searches}}) r JOIN suggestion_lists s ON s.term = r.first_word AND s.pos < 2
