-- Every request's ten best documents: score = sum of sqrt(tf) * idf / sqrt(dl) over matched tokens.
WITH q AS (SELECT DISTINCT request_id, task, unnest(regexp_extract_all(lower(first_word), '[\p{L}\p{N}_]+')) AS term
           FROM ({{accepted_searches}})),
m AS (SELECT q.request_id, q.task, p.id, round(sum(sqrt(p.tf) * s.idf / sqrt(p.dl)), 6) AS score
      FROM q JOIN ({{index_build}}) p ON p.task = q.task AND p.term = q.term
      JOIN ({{term_statistics}}) s ON s.term = q.term GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id) AS rank FROM m) WHERE rank <= 10
