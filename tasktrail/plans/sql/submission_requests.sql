SELECT sub_id, uri AS url, 3 AS depth, task, userid AS "user", uri || ' 3 ' || task || ' ' || userid AS line
FROM form_submissions
WHERE uri IS NOT NULL AND task IS NOT NULL AND userid IS NOT NULL
  AND uri <> 'undefined' AND task <> 'undefined' AND userid <> 'undefined'
