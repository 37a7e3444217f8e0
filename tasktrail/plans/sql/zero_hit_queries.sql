WITH c AS (SELECT r.request_id, any_value(r.task) AS task, any_value(r.first_word) AS first_word, count(h.id) AS hits
           FROM ({{accepted_searches}}) r LEFT JOIN ({{scored_hits}}) h USING (request_id) GROUP BY r.request_id)
SELECT task, first_word, count(*) AS requests FROM c GROUP BY task, first_word HAVING max(hits) = 0
