SELECT task, url_key, arrived_at AS visited_at FROM ({{first_visits}})
WHERE arrived_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY
