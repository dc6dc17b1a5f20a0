WITH occ_now AS (
WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), occ AS (
  SELECT area_id, greatest(0, sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END))::BIGINT AS current_visitors
  FROM ev GROUP BY area_id
)
SELECT * FROM occ
), traffic_now AS (
WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT area_id, make_timestamp((floor(epoch_us(event_time) / 60000000)::BIGINT + 1) * 60000000) AS window_end,
       count(*) FILTER (WHERE action = 'in')::BIGINT AS in_count, count(*) FILTER (WHERE action = 'out')::BIGINT AS out_count
FROM ev GROUP BY ALL
), alerts_now AS (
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
), checked AS (
  SELECT 'area_stats_sink' AS table_name, area_id, NULL::TIMESTAMP AS window_end, n.area_id IS NULL AS surplus, s.area_id IS NULL AS missing,
         n.current_visitors IS DISTINCT FROM s.current_visitors AS different
  FROM (SELECT * FROM occ_now WHERE area_id IS NOT NULL) n FULL JOIN area_stats_sink s USING (area_id)
  UNION ALL
  SELECT 'traffic_sink', area_id, window_end, n.area_id IS NULL, s.area_id IS NULL,
         n.in_count IS DISTINCT FROM s.in_count OR n.out_count IS DISTINCT FROM s.out_count
  FROM (SELECT * FROM traffic_now WHERE area_id IS NOT NULL) n
  FULL JOIN (SELECT * REPLACE (timezone('UTC', window_end) AS window_end) FROM traffic_sink) s USING (area_id, window_end)
  UNION ALL
  SELECT 'alert_sink', area_id, NULL, n.area_id IS NULL, s.area_id IS NULL,
         n.current_visitors IS DISTINCT FROM s.current_visitors OR n.alert_level IS DISTINCT FROM s.alert_level
  FROM alerts_now n FULL JOIN alert_sink s USING (area_id)
)
SELECT table_name, area_id, window_end,
       CASE WHEN missing THEN 'missing' WHEN surplus THEN 'not_in_history' ELSE 'different' END AS problem
FROM checked WHERE missing OR surplus OR different
