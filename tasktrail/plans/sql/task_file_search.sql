WITH w AS (SELECT term FROM ({{index_build}}) WHERE task = 'lit_review' GROUP BY term ORDER BY count(*) DESC, term LIMIT 1),
m AS (SELECT p.id, round(sum(sqrt(p.tf) * s.idf / sqrt(p.dl)), 6) AS score
      FROM ({{index_build}}) p JOIN w USING (term) JOIN ({{term_statistics}}) s USING (term)
      WHERE p.task = 'lit_review' GROUP BY p.id)
SELECT rank::INTEGER AS rank, m.id, m.score, d."user" FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, id) AS rank FROM m) m
JOIN ({{file_store}}) d ON d.task = 'lit_review' AND d.id = m.id WHERE rank <= 10
