SELECT lower(regexp_extract(src_url, '://([^/?#]*)', 1)) AS host, count(*) AS links,
       count(*) FILTER (WHERE NOT dst_fetched) AS dangling,
       (count(*) FILTER (WHERE NOT dst_fetched))::DOUBLE / count(*) AS share
FROM ({{link_graph_edges}}) GROUP BY 1
