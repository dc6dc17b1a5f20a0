WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT action, count(*)::BIGINT AS events,
       (CASE WHEN action = 'in' THEN 1 ELSE -1 END)::INT AS occupancy_delta,
       CASE WHEN action = 'in' THEN 'in_count' WHEN action = 'out' THEN 'out_count' END AS traffic_column
FROM ev GROUP BY action
