WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT user_id, area_id, event_time AS entered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, coalesce(action = 'in', false) DESC, seq DESC) AS n
  FROM ev WHERE user_id IS NOT NULL AND event_time >= TIMESTAMP '2026-04-18' AND event_time < TIMESTAMP '2026-04-18 05:00:00')
WHERE n = 1 AND action = 'in'
