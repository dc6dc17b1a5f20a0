WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT user_id, area_id, action, seq AS first_seq, nseq AS second_seq, event_time AS first_time, nt AS second_time,
       ((epoch_us(nt) - epoch_us(event_time)) // 1000)::BIGINT AS gap_ms
FROM (SELECT *, lead(action) OVER w AS nact, lead(seq) OVER w AS nseq, lead(event_time) OVER w AS nt FROM ev
      WINDOW w AS (PARTITION BY user_id, area_id ORDER BY event_time, seq))
WHERE action IS NOT NULL AND nact = action
