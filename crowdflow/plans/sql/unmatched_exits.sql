WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT seq, user_id, area_id, event_time FROM (
  SELECT *, lag(action) OVER (PARTITION BY user_id, area_id ORDER BY event_time, seq) AS pact FROM ev)
WHERE action = 'out' AND NOT coalesce(pact = 'in', false)
