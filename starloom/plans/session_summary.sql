-- Per production tenant and client session id: user, event count, first and last time, length.
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM app_events),
     p AS (SELECT topic, try(decode(value)) AS m FROM r),
     e AS (SELECT topic,
                  json_extract_string(m, '$.userProperty.user_id') AS user_id,
                  json_extract_string(m, '$.userProperty.session_id') AS session_id,
                  json_extract_string(m, '$.eventName') AS event_name,
                  CASE WHEN json_type(m, '$._ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(m, '$._ts') AS BIGINT) END AS ts
           FROM p
           WHERE m IS NOT NULL AND json_valid(m) AND json_type(m) = 'OBJECT'
             AND NOT list_contains(string_split(topic, '.'), 'test')
             AND json_type(m, '$.userProperty') = 'OBJECT')
SELECT topic, session_id, min(user_id) AS user_id, count(*)::BIGINT AS events,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(trunc((max(ts) - min(ts)) / 1000) AS BIGINT) AS length_s,
       count(DISTINCT event_name)::BIGINT AS distinct_names
FROM e WHERE user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY topic, session_id
