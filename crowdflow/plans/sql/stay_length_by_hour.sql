WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id FROM visitor_events
), nx AS (
  SELECT *, lead(action) OVER w AS next_action, lead(event_time) OVER w AS next_time
  FROM ev WHERE area_id IS NOT NULL WINDOW w AS (PARTITION BY user_id, area_id ORDER BY event_time, seq)
), st AS (
  SELECT area_id, hour(event_time)::INT AS entry_hour,
         (epoch_us(next_time) - epoch_us(event_time)) // 60000000 AS duration_minutes
  FROM nx WHERE action = 'in' AND next_action = 'out'
)
SELECT area_id, entry_hour, count(*) AS stays, quantile_disc(duration_minutes, 0.5)::BIGINT AS median_minutes
FROM st GROUP BY area_id, entry_hour
