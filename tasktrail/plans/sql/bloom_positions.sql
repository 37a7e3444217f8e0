-- The six bit positions of each first-visit key (m = 9,585,059), from the two halves of its MD5.
SELECT key, ((h1 + i * h2) % 9585059) AS pos FROM (
  SELECT key, ('0x' || substr(md5(key), 1, 8))::BIGINT AS h1, ('0x' || substr(md5(key), 9, 8))::BIGINT AS h2
  FROM (SELECT task || '|' || url_key AS key FROM ({{first_visits}}))
), range(6) t(i)
