WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), st AS (
  SELECT user_id, area_id, event_time AS entry_time, nt AS exit_time,
         date_sub('minute', event_time, nt)::BIGINT AS duration_minutes
  FROM (SELECT *, lead(action) OVER w AS nact, lead(event_time) OVER w AS nt FROM ev
        WINDOW w AS (PARTITION BY user_id, area_id ORDER BY event_time, seq))
  WHERE action = 'in' AND nact = 'out'
)
SELECT area_id, count(*)::BIGINT AS stays, avg(duration_minutes)::DOUBLE AS avg_duration_minutes,
       avg((epoch_us(exit_time) - epoch_us(entry_time)) / 1000000.0)::DOUBLE AS avg_duration_seconds
FROM st GROUP BY area_id
