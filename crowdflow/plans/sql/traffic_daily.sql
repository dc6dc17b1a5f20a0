WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT area_id, CAST(event_time AS DATE) AS traffic_date,
       count(*) FILTER (WHERE action = 'in')::BIGINT AS in_count, count(*) FILTER (WHERE action = 'out')::BIGINT AS out_count,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('in', 'out'))::BIGINT AS other_count
FROM ev GROUP BY ALL
