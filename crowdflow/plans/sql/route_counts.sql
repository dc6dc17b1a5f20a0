WITH ev AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, area_id, action, user_id
  FROM visitor_events
), rt AS (
  SELECT user_id, area_id AS from_area, narea AS to_area, nt AS route_time,
         date_sub('minute', event_time, nt)::BIGINT AS travel_time_minutes
  FROM (SELECT *, lead(action) OVER w AS nact, lead(event_time) OVER w AS nt, lead(area_id) OVER w AS narea FROM ev
        WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq))
  WHERE action = 'out' AND area_id IS NOT NULL AND nact = 'in' AND narea IS NOT NULL AND narea <> area_id
)
SELECT from_area, to_area, count(*)::BIGINT AS moves, avg(travel_time_minutes)::DOUBLE AS avg_travel_minutes,
       max(travel_time_minutes)::BIGINT AS max_travel_minutes FROM rt GROUP BY ALL
