WITH t AS (SELECT task, id, regexp_extract_all(lower(content), '[\p{L}\p{N}_]+') AS toks FROM ({{file_store}})),
e AS (SELECT task, id, len(toks) AS dl, unnest(toks) AS term FROM t)
SELECT term, task, id, count(*) AS tf, any_value(dl)::BIGINT AS dl FROM e GROUP BY term, task, id
