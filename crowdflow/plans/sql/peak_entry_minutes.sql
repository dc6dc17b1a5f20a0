WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), tpm AS (
  SELECT area_id, make_timestamp((floor(epoch_us(event_time) / 60000000)::BIGINT + 1) * 60000000) AS window_end,
         count(*) FILTER (WHERE action = 'in')::BIGINT AS in_count, count(*) FILTER (WHERE action = 'out')::BIGINT AS out_count
  FROM ev WHERE area_id IS NOT NULL GROUP BY ALL
)
SELECT area_id, traffic_date, minute_rank::INT AS minute_rank, window_end, in_count, out_count FROM (
  SELECT *, CAST(window_end - INTERVAL 1 MINUTE AS DATE) AS traffic_date,
         row_number() OVER (PARTITION BY area_id, CAST(window_end - INTERVAL 1 MINUTE AS DATE)
                            ORDER BY in_count DESC, window_end) AS minute_rank
  FROM tpm) WHERE minute_rank <= 3
