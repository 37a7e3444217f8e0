SELECT r.request_id, count(h.id) AS hits, CASE WHEN count(h.id) = 0 THEN 'no' ELSE count(h.id)::VARCHAR END AS answer
FROM ({{accepted_searches}}) r LEFT JOIN ({{scored_hits}}) h USING (request_id) GROUP BY r.request_id
