WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT make_timestamp((floor(epoch_us(event_time) / 60000000)::BIGINT + 1) * 60000000) AS window_end,
       count(*) FILTER (WHERE action = 'in')::BIGINT AS in_count, count(*) FILTER (WHERE action = 'out')::BIGINT AS out_count
FROM ev GROUP BY ALL
