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
), ep AS (
  SELECT *, sum(CASE WHEN level IS NOT NULL AND level_before IS NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY area_id ORDER BY event_time, seq) AS episode,
         level IS NULL AND level_before IS NOT NULL AS is_end
  FROM lv
)
SELECT area_id, min(event_time) FILTER (WHERE level IS NOT NULL) AS start_time,
       min(event_time) FILTER (WHERE is_end) AS end_time,
       max(n) FILTER (WHERE level IS NOT NULL)::BIGINT AS peak_visitors,
       bool_or(level = '红色警戒') FILTER (WHERE level IS NOT NULL) AS reached_red
FROM ep WHERE episode > 0 AND (level IS NOT NULL OR is_end) GROUP BY area_id, episode
