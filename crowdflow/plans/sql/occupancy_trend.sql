WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), h AS (
  SELECT area_id, make_timestamp((floor(epoch_us(event_time) / 3600000000)::BIGINT + 1) * 3600000000) AS window_end,
         sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END) AS net
  FROM ev WHERE area_id IS NOT NULL GROUP BY ALL
)
SELECT area_id, window_end,
       greatest(0, sum(net) OVER (PARTITION BY area_id ORDER BY window_end))::BIGINT AS current_visitors FROM h
