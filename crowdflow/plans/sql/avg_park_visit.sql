WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), st AS (
  SELECT user_id, area_id, event_time AS entry_time, nt AS exit_time,
         date_sub('minute', event_time, nt)::BIGINT AS duration_minutes
  FROM (SELECT *, lead(action) OVER w AS nact, lead(event_time) OVER w AS nt FROM ev
        WINDOW w AS (PARTITION BY user_id, area_id ORDER BY event_time, seq))
  WHERE action = 'in' AND nact = 'out'
), v AS (
  SELECT user_id, CAST(entry_time AS DATE) AS d, min(entry_time) AS f, max(exit_time) AS l, count(*) AS stops
  FROM st WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT count(*)::BIGINT AS visits, avg((epoch_us(l) - epoch_us(f)) / 60000000.0)::DOUBLE AS avg_visit_minutes,
       avg(stops)::DOUBLE AS avg_stops FROM v
