WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), run AS (
  SELECT e.*, greatest(0, s)::BIGINT AS n, greatest(0, s - d)::BIGINT AS n_before
  FROM (SELECT *, CASE WHEN action = 'in' THEN 1 ELSE -1 END AS d,
               sum(CASE WHEN action = 'in' THEN 1 ELSE -1 END) OVER (PARTITION BY area_id ORDER BY event_time, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
        FROM ev WHERE area_id IS NOT NULL) e
)
SELECT area_id, visit_date, n AS peak_visitors, event_time AS peak_time FROM (
  SELECT *, CAST(event_time AS DATE) AS visit_date,
         row_number() OVER (PARTITION BY area_id, CAST(event_time AS DATE) ORDER BY n DESC, event_time, seq) AS rk
  FROM run) WHERE rk = 1
