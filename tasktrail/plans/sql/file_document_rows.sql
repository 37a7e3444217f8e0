SELECT * FROM (
  SELECT seq, task, regexp_replace(filename, '[ \t\n\r\f\x0B]', '', 'g') AS id, 'file' AS kind,
         NULL::VARCHAR AS url, regexp_replace(filename, '[ \t\n\r\f\x0B]', '', 'g') AS file,
         NULL::VARCHAR AS title, content, "user", arrived_at
  FROM ({{decoded_doc_events}}) WHERE reason IS NULL) WHERE id <> ''
