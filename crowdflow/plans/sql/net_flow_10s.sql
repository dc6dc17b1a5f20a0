WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT area_id, make_timestamp((floor(epoch_us(event_time) / 10000000)::BIGINT + 1) * 10000000) AS window_end,
       sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END)::BIGINT AS net_flow
FROM ev GROUP BY ALL
