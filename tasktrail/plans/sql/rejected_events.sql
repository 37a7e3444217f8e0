WITH up AS (SELECT upload_id, body, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM upload_bodies),
fd AS (SELECT seq, body, regexp_replace(filename, '[ \t\n\r\f\x0B]', '', 'g') AS id
       FROM ({{decoded_doc_events}}) d JOIN (SELECT DISTINCT ON (seq) seq AS s2, body FROM file_events) b ON b.s2 = d.seq
       WHERE reason IS NULL)
SELECT 'url_requests' AS feed, seq AS src_id, reason, line AS raw FROM ({{decoded_requests}}) WHERE reason IS NOT NULL
UNION ALL SELECT 'file_events', d.seq, d.reason, b.body FROM ({{decoded_doc_events}}) d
  JOIN (SELECT DISTINCT ON (seq) seq, body FROM file_events) b USING (seq) WHERE d.reason IS NOT NULL
UNION ALL SELECT 'file_events', seq, 'empty_id', body FROM fd WHERE id = ''
UNION ALL SELECT 'search_requests', s.request_id, s.reason, r.args FROM ({{decoded_searches}}) s
  JOIN search_requests r USING (request_id) WHERE s.reason IS NOT NULL
UNION ALL SELECT 'form_submissions', sub_id, 'missing_field', uri FROM form_submissions
  WHERE uri IS NULL OR task IS NULL OR userid IS NULL OR uri = 'undefined' OR task = 'undefined' OR userid = 'undefined'
UNION ALL SELECT 'upload_bodies', upload_id,
  CASE WHEN j IS NULL THEN 'json' WHEN json_type(j, '$.userid') IS DISTINCT FROM 'VARCHAR' THEN 'no_userid' ELSE 'no_filename' END, body
  FROM up WHERE j IS NULL OR json_type(j, '$.userid') IS DISTINCT FROM 'VARCHAR' OR json_type(j, '$.filename') IS DISTINCT FROM 'VARCHAR'
UNION ALL SELECT 'activity_responses', response_id, 'json', body FROM activity_responses
  WHERE NOT (coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY')
