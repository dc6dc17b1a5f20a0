WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id FROM visitor_events
), nx AS (
  SELECT *, lead(action) OVER w AS next_action, lead(event_time) OVER w AS next_time
  FROM ev WHERE area_id IS NOT NULL WINDOW w AS (PARTITION BY user_id, area_id ORDER BY event_time, seq)
), st AS (
  SELECT user_id, area_id, event_time AS entry_time, next_time AS exit_time,
         (epoch_us(next_time) - epoch_us(event_time)) // 60000000 AS duration_minutes
  FROM nx WHERE action = 'in' AND next_action = 'out'
), p AS (SELECT area_id, quantile_disc(duration_minutes, 0.99) AS p99_minutes FROM st GROUP BY area_id)
SELECT st.*, p99_minutes FROM st JOIN p USING (area_id) WHERE duration_minutes > 2 * p99_minutes
