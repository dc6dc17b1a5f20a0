WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), st AS (
  SELECT user_id, area_id, event_time AS entry_time, nt AS exit_time,
         date_sub('minute', event_time, nt)::BIGINT AS duration_minutes
  FROM (SELECT *, lead(action) OVER w AS nact, lead(event_time) OVER w AS nt FROM ev
        WINDOW w AS (PARTITION BY user_id, area_id ORDER BY event_time, seq))
  WHERE action = 'in' AND nact = 'out'
), c AS (
  SELECT area_id, duration_minutes,
         sum(count(*)) OVER (PARTITION BY area_id ORDER BY duration_minutes) AS cum,
         sum(count(*)) OVER (PARTITION BY area_id) AS n
  FROM st WHERE area_id IS NOT NULL GROUP BY area_id, duration_minutes
)
SELECT area_id, max(n)::BIGINT AS stays,
       min(duration_minutes) FILTER (WHERE cum >= 0.5 * n)::BIGINT AS median_minutes,
       min(duration_minutes) FILTER (WHERE cum >= 0.9 * n)::BIGINT AS p90_minutes
FROM c GROUP BY area_id
