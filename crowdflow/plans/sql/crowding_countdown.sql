WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), now AS (
  SELECT area_id, greatest(0, sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END))::BIGINT AS n,
         coalesce(sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END) FILTER (WHERE event_time >= TIMESTAMP '2026-04-18 04:30:00'), 0) / 30.0 AS r
  FROM ev WHERE area_id IS NOT NULL AND event_time < TIMESTAMP '2026-04-18 05:00:00' GROUP BY area_id
), lim AS (
  SELECT n.*, coalesce(warning_threshold, 99999) AS w, coalesce(alert_threshold, 999999) AS a
  FROM now n LEFT JOIN area_thresholds t ON t.area_id = n.area_id
)
SELECT area_id, n AS current_visitors, r::DOUBLE AS net_per_minute,
       CASE WHEN n > w THEN 0 WHEN r > 0 THEN (w - n) / r::DOUBLE END AS minutes_to_warning,
       CASE WHEN n > a THEN 0 WHEN r > 0 THEN (a - n) / r::DOUBLE END AS minutes_to_alert
FROM lim
