WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), run AS (
  SELECT e.*, greatest(0, s)::BIGINT AS n, greatest(0, s - d)::BIGINT AS n_before
  FROM (SELECT *, CASE WHEN action = 'in' THEN 1 ELSE -1 END AS d,
               sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END) OVER (PARTITION BY area_id ORDER BY event_time, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
        FROM ev WHERE area_id IS NOT NULL) e
), lv AS (
  SELECT r.*, coalesce(t.warning_threshold, 99999) AS w, coalesce(t.alert_threshold, 999999) AS a,
         CASE WHEN n <= coalesce(t.warning_threshold, 99999) THEN NULL
              WHEN n > coalesce(t.alert_threshold, 999999) THEN '红色警戒' ELSE '黄色拥堵' END AS level,
         CASE WHEN n_before <= coalesce(t.warning_threshold, 99999) THEN NULL
              WHEN n_before > coalesce(t.alert_threshold, 999999) THEN '红色警戒' ELSE '黄色拥堵' END AS level_before
  FROM run r LEFT JOIN area_thresholds t ON r.area_id = t.area_id
)
SELECT event_time AS alert_time, area_id, n AS current_visitors, level AS alert_level,
       '【' || level || '】区域: ' || area_id || ', 当前人数: ' || CAST(n AS VARCHAR) || ', 已超过阈值: '
         || CAST(CASE WHEN n > a THEN a ELSE w END AS VARCHAR) || '人, 请相关人员注意！' AS alert_message
FROM lv WHERE level IS NOT NULL AND level IS DISTINCT FROM level_before
ORDER BY alert_time DESC, area_id LIMIT 20
