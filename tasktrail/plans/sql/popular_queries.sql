WITH c AS (SELECT task, lower(first_word) AS word, count(*) AS requests FROM ({{accepted_searches}})
           WHERE first_word <> '' GROUP BY 1, 2)
SELECT task, rank::INTEGER AS rank, word, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY task ORDER BY requests DESC, word) AS rank FROM c) WHERE rank <= 10
