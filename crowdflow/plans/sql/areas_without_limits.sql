WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT c.area_id, c.events,
       CASE WHEN t.area_id IS NULL THEN 'no_row' ELSE 'null_limit' END AS reason
FROM (SELECT area_id, count(*)::BIGINT AS events FROM ev WHERE area_id IS NOT NULL GROUP BY area_id) c
LEFT JOIN area_thresholds t ON c.area_id = t.area_id
WHERE t.area_id IS NULL OR t.warning_threshold IS NULL OR t.alert_threshold IS NULL
