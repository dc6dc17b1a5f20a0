WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT seq, user_id, area_id, event_time AS entry_time FROM (
  SELECT *, lead(seq) OVER (PARTITION BY user_id, area_id ORDER BY event_time, seq) AS nseq FROM ev)
WHERE action = 'in' AND nseq IS NULL
