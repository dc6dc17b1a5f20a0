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
)
SELECT msg_partition, msg_offset,
       CASE WHEN good THEN ts END AS event_time,
       CASE WHEN good THEN t ->> '$.area_id' END AS area_id,
       CASE WHEN good THEN t ->> '$.action' END AS action,
       CASE WHEN good THEN t ->> '$.user_id' END AS user_id,
       CASE WHEN t IS NOT NULL AND NOT good THEN t END AS corrupt_record
FROM d
