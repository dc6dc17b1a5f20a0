WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), occ AS (
  SELECT area_id, greatest(0, sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END))::BIGINT AS current_visitors
  FROM ev GROUP BY area_id
), tj AS (
  SELECT o.area_id, o.current_visitors, t.comfort_threshold::INT AS comfort_threshold,
         coalesce(t.warning_threshold, 99999)::INT AS warning_threshold,
         coalesce(t.alert_threshold, 999999)::INT AS alert_threshold
  FROM occ o LEFT JOIN area_thresholds t ON o.area_id = t.area_id
)
SELECT area_id, current_visitors, alert_threshold AS capacity,
       CASE WHEN alert_threshold = 0 THEN NULL ELSE 100.0 * current_visitors / alert_threshold END::DOUBLE AS saturation_pct,
       CASE WHEN current_visitors > alert_threshold THEN 'red' WHEN current_visitors > warning_threshold THEN 'yellow'
            ELSE 'green' END AS band,
       current_visitors > comfort_threshold AS above_comfort
FROM tj WHERE area_id IS NOT NULL
