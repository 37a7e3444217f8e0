WITH k AS (SELECT task || '|' || url_key AS key, min(seq) AS first_seq FROM ({{accepted_requests}}) GROUP BY 1),
p AS (SELECT key, first_seq, ((h1 + i * h2) % 9585059) AS pos FROM (
        SELECT key, first_seq, ('0x' || substr(md5(key), 1, 8))::BIGINT AS h1, ('0x' || substr(md5(key), 9, 8))::BIGINT AS h2 FROM k
      ), range(6) t(i)),
f AS (SELECT pos, min(first_seq) AS first FROM p GROUP BY pos),
s AS (SELECT key, bool_and(f.first < p.first_seq) AS skipped FROM p JOIN f USING (pos) GROUP BY key)
SELECT count(*) AS keys, count(*) FILTER (WHERE skipped) AS false_skips,
       (count(*) FILTER (WHERE skipped))::DOUBLE / count(*) AS rate FROM s
