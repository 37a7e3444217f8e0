WITH n AS (SELECT count(*) AS n_docs FROM ({{file_store}}))
SELECT term, count(*) AS df, any_value(n.n_docs) AS n_docs, 1 + ln(any_value(n.n_docs) / (count(*) + 1)) AS idf
FROM ({{index_build}}) p, n GROUP BY term
