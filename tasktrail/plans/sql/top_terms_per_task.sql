WITH w AS (SELECT p.task, p.term, sum(p.tf) * any_value(s.idf) AS weight
           FROM ({{index_build}}) p JOIN ({{term_statistics}}) s USING (term) GROUP BY p.task, p.term)
SELECT task, rank::INTEGER AS rank, term, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY task ORDER BY weight DESC, term) AS rank FROM w) WHERE rank <= 10
