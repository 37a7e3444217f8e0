WITH c AS (
  SELECT 'url_requests' AS feed, 'read' AS outcome, count(*) AS rows FROM url_requests
  UNION ALL SELECT 'url_requests', coalesce(reason, 'ok'), count(DISTINCT seq) FROM ({{decoded_requests}}) GROUP BY 2
  UNION ALL SELECT 'file_events', 'read', count(*) FROM file_events
  UNION ALL SELECT 'file_events', coalesce(reason, 'ok'), count(DISTINCT seq) FROM ({{decoded_doc_events}}) GROUP BY 2
  UNION ALL SELECT 'search_requests', 'read', count(*) FROM search_requests
  UNION ALL SELECT 'search_requests', coalesce(reason, 'ok'), count(DISTINCT request_id) FROM ({{decoded_searches}}) GROUP BY 2
  UNION ALL SELECT 'activity', 'read', count(*) FROM activity_responses
  UNION ALL SELECT 'activity', 'events', count(*) FROM ({{activity_events}})
  UNION ALL SELECT 'activity', 'kept', count(*) FROM ({{activity_poll_stream}}))
SELECT * FROM c WHERE rows > 0
