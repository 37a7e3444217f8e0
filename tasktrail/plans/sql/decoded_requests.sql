-- Every distinct request line, split on single spaces after dropping trailing spaces.
WITH d AS (SELECT DISTINCT ON (seq) seq, arrived_at, line FROM url_requests),
p AS (SELECT seq, arrived_at, line, string_split(rtrim(line, ' '), ' ') AS f FROM d),
q AS (SELECT *, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS dep FROM p),
r AS (SELECT *, CASE WHEN line IS NULL OR len(f) <> 4 THEN 'fields'
                     WHEN dep IS NULL THEN 'depth'
                     WHEN dep < 0 THEN 'negative' END AS reason FROM q)
SELECT seq, arrived_at, line,
       CASE WHEN reason IS NULL THEN f[1] END AS url,
       CASE WHEN reason IS NULL THEN dep END AS depth,
       CASE WHEN reason IS NULL THEN f[3] END AS task,
       CASE WHEN reason IS NULL THEN f[4] END AS "user",
       CASE WHEN reason IS NULL THEN split_part(f[1], '#', 1) END AS url_key,
       reason
FROM r
