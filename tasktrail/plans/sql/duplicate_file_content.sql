WITH d AS (SELECT task, id, content FROM ({{file_store}}) WHERE content IS NOT NULL AND content <> ''),
g AS (SELECT content, count(*) AS copies, min({'t': task, 'i': id}) AS f FROM d GROUP BY content HAVING count(*) >= 2)
SELECT d.task, d.id, g.copies, g.f.t AS first_task, g.f.i AS first_id FROM d JOIN g USING (content)
