SELECT task, 0::BIGINT AS pages, count(*) AS files, count(DISTINCT "user") AS users FROM ({{file_store}}) GROUP BY task
