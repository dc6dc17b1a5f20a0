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
SELECT area_id, TIMESTAMP '2026-04-29 00:00:00' AS last_alert_time, current_visitors,
       CASE WHEN current_visitors > alert_threshold THEN '红色警戒' ELSE '黄色拥堵' END AS alert_level,
       '【' || CASE WHEN current_visitors > alert_threshold THEN '红色警戒' ELSE '黄色拥堵' END || '】区域: ' || area_id
         || ', 当前人数: ' || CAST(current_visitors AS VARCHAR) || ', 已超过阈值: '
         || CAST(CASE WHEN current_visitors > alert_threshold THEN alert_threshold ELSE warning_threshold END AS VARCHAR)
         || '人, 请相关人员注意！' AS alert_message
FROM tj WHERE area_id IS NOT NULL AND current_visitors > warning_threshold
