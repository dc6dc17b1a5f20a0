WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT seq, event_time, area_id, action, user_id, ((epoch_us(mark) - epoch_us(event_time)) // 1000)::BIGINT AS lateness_ms
FROM (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM ev)
WHERE epoch_us(mark) - epoch_us(event_time) > 5000000
