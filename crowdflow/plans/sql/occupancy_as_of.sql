WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT area_id, greatest(0, sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END))::BIGINT AS current_visitors
FROM ev WHERE event_time < TIMESTAMP '2026-04-15 12:00:00' GROUP BY area_id
