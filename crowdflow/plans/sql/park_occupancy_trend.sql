WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), h AS (
  SELECT area_id, make_timestamp((floor(epoch_us(event_time) / 3600000000)::BIGINT + 1) * 3600000000) AS window_end,
         sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END) AS net
  FROM ev WHERE area_id IS NOT NULL GROUP BY ALL
), cums AS (
  SELECT area_id, window_end, sum(net) OVER (PARTITION BY area_id ORDER BY window_end) AS cum FROM h
), grid AS (
  SELECT a.area_id, w.window_end FROM (SELECT DISTINCT area_id FROM h) a CROSS JOIN (SELECT DISTINCT window_end FROM h) w
)
SELECT g.window_end, sum(greatest(0, c.cum))::BIGINT AS total_visitors
FROM grid g ASOF JOIN cums c ON g.area_id = c.area_id AND c.window_end <= g.window_end
GROUP BY g.window_end
