-- The store: per (task, id) the file document with the highest seq.
SELECT task, id, file, "user", content, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY task, id ORDER BY seq DESC) AS rn FROM ({{file_document_rows}})
) WHERE rn = 1
