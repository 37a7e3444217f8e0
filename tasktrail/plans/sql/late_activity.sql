WITH w AS (SELECT response_id, coalesce(lag(epoch_us(polled_at) // 1000) OVER (ORDER BY polled_at, response_id), 0) AS window_start_ms
           FROM activity_responses)
SELECT e.response_id, e.pos, e.evt_time, w.window_start_ms, w.window_start_ms - e.evt_time AS lateness_ms
FROM ({{activity_events}}) e JOIN w USING (response_id) WHERE e.evt_time < w.window_start_ms
