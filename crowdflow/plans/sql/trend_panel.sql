WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), known AS (
  SELECT area_id, event_time, CASE WHEN action = 'in' THEN 1 ELSE -1 END AS d FROM ev WHERE area_id IS NOT NULL
), ends AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-04-18 05:01:00', TIMESTAMP '2026-04-18 06:00:00', INTERVAL 1 MINUTE)) AS window_end
)
SELECT area_id, window_end, greatest(0, sum(d))::BIGINT AS current_visitors
FROM ends JOIN known ON event_time < window_end GROUP BY ALL
