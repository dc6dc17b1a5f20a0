WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT area_id, CAST(event_time AS DATE) AS visit_date, count(DISTINCT user_id)::BIGINT AS visitors,
       count(*)::BIGINT AS entries
FROM ev WHERE action = 'in' AND user_id IS NOT NULL AND area_id IS NOT NULL GROUP BY ALL
