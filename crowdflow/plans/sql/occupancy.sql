WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), occ AS (
  SELECT area_id, greatest(0, sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END))::BIGINT AS current_visitors
  FROM ev GROUP BY area_id
)
SELECT * FROM occ
