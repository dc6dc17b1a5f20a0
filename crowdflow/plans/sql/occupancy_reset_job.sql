WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), inside AS (
  SELECT user_id, area_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, coalesce(action = 'in', false) DESC, seq DESC) AS n
    FROM ev WHERE user_id IS NOT NULL AND event_time >= TIMESTAMP '2026-04-18' AND event_time < TIMESTAMP '2026-04-18 05:00:00')
  WHERE n = 1 AND action = 'in'
), areas AS (
  SELECT area_id FROM ev WHERE event_time < TIMESTAMP '2026-04-18 05:00:00' AND area_id IS NOT NULL
  UNION SELECT area_id FROM area_stats_sink
)
SELECT a.area_id, (SELECT count(*) FROM inside i WHERE i.area_id = a.area_id) AS current_visitors,
       s.current_visitors AS previous_visitors
FROM areas a LEFT JOIN area_stats_sink s ON s.area_id = a.area_id
