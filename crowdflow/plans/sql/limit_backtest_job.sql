WITH ev AS (
  SELECT DISTINCT seq, event_time, area_id, action, user_id FROM visitor_events
), run AS (
  SELECT area_id, event_time, seq, greatest(0, sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END) OVER w) AS n,
         coalesce(lead(event_time) OVER w, (SELECT max(event_time) FROM visitor_events)) AS until
  FROM ev WHERE area_id IS NOT NULL WINDOW w AS (PARTITION BY area_id ORDER BY event_time, seq)
), states AS (
  SELECT r.*, p.limit_pct, n > t.warning_threshold * p.limit_pct / 100.0 AS crowded, n > t.alert_threshold * p.limit_pct / 100.0 AS above,
         coalesce(lag(n) OVER (PARTITION BY r.area_id, p.limit_pct ORDER BY event_time, seq), 0) > t.warning_threshold * p.limit_pct / 100.0 AS was
  FROM run r JOIN area_thresholds t ON r.area_id = t.area_id, (VALUES (50), (75), (100), (125), (200)) p(limit_pct)
  WHERE t.warning_threshold IS NOT NULL AND t.alert_threshold IS NOT NULL
)
SELECT area_id, limit_pct, count(*) FILTER (WHERE crowded AND NOT was) AS episodes,
       coalesce(sum(epoch_us(until) - epoch_us(event_time)) FILTER (WHERE crowded), 0) / 60000000.0 AS crowded_minutes,
       coalesce(sum(epoch_us(until) - epoch_us(event_time)) FILTER (WHERE crowded AND above), 0) / 60000000.0 AS red_minutes
FROM states GROUP BY area_id, limit_pct
