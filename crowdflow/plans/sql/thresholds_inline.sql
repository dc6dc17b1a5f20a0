WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), occ AS (
  SELECT area_id, greatest(0, sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END))::BIGINT AS current_visitors
  FROM ev GROUP BY area_id
)
SELECT area_id, current_visitors,
       (CASE area_id WHEN '好莱坞大道' THEN 100 WHEN '哈利波特的魔法世界' THEN 180 WHEN '小黄人乐园' THEN 120
                     WHEN '侏罗纪世界大冒险' THEN 250 WHEN '变形金刚基地' THEN 220 ELSE 99999 END)::INT AS warning_threshold,
       (CASE area_id WHEN '好莱坞大道' THEN 120 WHEN '哈利波特的魔法世界' THEN 200 WHEN '小黄人乐园' THEN 150
                     WHEN '侏罗纪世界大冒险' THEN 300 WHEN '变形金刚基地' THEN 250 ELSE 999999 END)::INT AS alert_threshold
FROM occ
