WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
)
SELECT area_id, CAST(event_time AS DATE) AS read_date,
       count(*) FILTER (WHERE action = 'in')::BIGINT AS entries,
       count(*) FILTER (WHERE action = 'out')::BIGINT AS exits,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN ('in', 'out'))::BIGINT AS other_reads,
       count(*) FILTER (WHERE action IS NOT NULL AND nact = action
                        AND epoch_us(nt) - epoch_us(event_time) <= 1000000)::BIGINT AS double_taps,
       CASE WHEN count(*) FILTER (WHERE action = 'in') > 0
            THEN count(*) FILTER (WHERE action = 'out') / count(*) FILTER (WHERE action = 'in') END::DOUBLE AS exit_ratio
FROM (SELECT *, lead(action) OVER w AS nact, lead(event_time) OVER w AS nt FROM ev WHERE area_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_id, area_id ORDER BY event_time, seq))
GROUP BY ALL
