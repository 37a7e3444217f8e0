WITH v AS ({{query_expansion}}),
q AS (SELECT DISTINCT request_id, variant, task, query, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}_]+')) AS term FROM v),
m AS (SELECT q.request_id, q.variant, any_value(q.query) AS query, p.id, round(sum(sqrt(p.tf) * s.idf / sqrt(p.dl)), 6) AS score
      FROM q JOIN ({{index_build}}) p ON p.task = q.task AND p.term = q.term
      JOIN ({{term_statistics}}) s ON s.term = q.term GROUP BY q.request_id, q.variant, p.id)
SELECT request_id, variant::INTEGER AS variant, rank::INTEGER AS rank, id, score, query FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id, variant ORDER BY score DESC, id) AS rank FROM m) WHERE rank <= 10
