WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), st AS (
  SELECT user_id, area_id, event_time AS entry_time, nt AS exit_time,
         date_sub('minute', event_time, nt)::BIGINT AS duration_minutes
  FROM (SELECT *, lead(action) OVER w AS nact, lead(event_time) OVER w AS nt FROM ev
        WINDOW w AS (PARTITION BY user_id, area_id ORDER BY event_time, seq))
  WHERE action = 'in' AND nact = 'out'
), p AS (
  SELECT list(area_id ORDER BY entry_time, exit_time, area_id) AS path, count(*) AS stops
  FROM st WHERE user_id IS NOT NULL AND area_id IS NOT NULL GROUP BY user_id, CAST(entry_time AS DATE)
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS path_rank, path, count(*)::BIGINT AS visits
FROM p WHERE stops >= 2 GROUP BY path ORDER BY path_rank LIMIT 10
