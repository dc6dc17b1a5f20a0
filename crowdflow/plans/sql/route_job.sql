WITH m AS (
  SELECT msg_partition, msg_offset, broker_time, CASE WHEN msg_value IS NOT NULL THEN decode(msg_value) END AS t
  FROM gate_messages
), j AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) END AS ty FROM m
), f AS (
  SELECT *, CASE WHEN ty = 'OBJECT' THEN json_type(t, '$.event_time') END AS et_type,
         CASE WHEN ty = 'OBJECT' THEN t ->> '$.event_time' END AS et
  FROM j
), d AS (
  SELECT *, coalesce(ty = 'OBJECT' AND (et IS NULL OR (et_type = 'VARCHAR'
              AND regexp_full_match(et, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z?')
              AND try_strptime(rtrim(et, 'Z'), '%Y-%m-%dT%H:%M:%S.%g') IS NOT NULL)), false) AS good,
         try_strptime(rtrim(et, 'Z'), '%Y-%m-%dT%H:%M:%S.%g') AS ts
  FROM f
), g AS (
  SELECT msg_partition, msg_offset, timezone('UTC', broker_time) AS broker_time, ts AS event_time,
         t ->> '$.area_id' AS area_id, t ->> '$.action' AS action, t ->> '$.user_id' AS user_id
  FROM d WHERE good AND ts IS NOT NULL
)
SELECT user_id, area_id AS from_area, narea AS to_area, nt AS route_time,
       date_sub('minute', event_time, nt)::BIGINT AS travel_time_minutes
FROM (SELECT *, lead(action) OVER w AS nact, lead(event_time) OVER w AS nt, lead(area_id) OVER w AS narea FROM g
      WINDOW w AS (PARTITION BY user_id ORDER BY event_time, broker_time, msg_partition, msg_offset))
WHERE action = 'out' AND area_id IS NOT NULL AND nact = 'in' AND narea IS NOT NULL AND narea <> area_id
