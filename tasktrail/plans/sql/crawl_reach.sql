-- Every (task, url_key, depth) state reachable from a seed through fetched pages;
-- a pair's depth left is its largest reachable depth.
WITH RECURSIVE edges AS (SELECT DISTINCT src_url, dst_key FROM ({{link_graph_edges}})),
reach(task, url_key, d) AS (
  SELECT DISTINCT task, url_key, depth FROM ({{accepted_requests}})
  UNION
  SELECT r.task, e.dst_key, r.d - 1 FROM reach r JOIN edges e ON e.src_url = r.url_key WHERE r.d > 0
)
SELECT task, url_key, max(d) AS depth_left FROM reach GROUP BY task, url_key
