WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), f AS (
  SELECT area_id, make_timestamp((floor(epoch_us(event_time) / 60000000)::BIGINT + 1) * 60000000) AS window_end,
         count(*) FILTER (WHERE action = 'in')::BIGINT AS in_count, count(*) FILTER (WHERE action = 'out')::BIGINT AS out_count
  FROM ev WHERE area_id IS NOT NULL GROUP BY ALL
)
SELECT s.area_id, timezone('UTC', s.window_end) AS window_end, s.in_count, s.out_count FROM traffic_sink s
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.area_id = s.area_id AND f.window_end = timezone('UTC', s.window_end))
UNION ALL SELECT * FROM f
