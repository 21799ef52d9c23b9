-- Distinct identified users and events per production tenant and clamped UTC day.
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM app_events),
     p AS (SELECT topic, try(decode(value)) AS m FROM r),
     j AS (SELECT topic, m FROM p
           WHERE m IS NOT NULL AND json_valid(m) AND json_type(m) = 'OBJECT'
             AND NOT list_contains(string_split(topic, '.'), 'test')
             AND json_type(m, '$.userProperty') = 'OBJECT'),
     e AS (SELECT topic, json_extract_string(m, '$.userProperty.user_id') AS user_id,
                  CASE WHEN json_type(m, '$._ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(m, '$._ts') AS BIGINT) END AS ts
           FROM j),
     d AS (SELECT topic, user_id,
                  CAST(strftime(make_timestamp(ts * 1000), '%Y%m%d') AS INTEGER) AS day
           FROM e WHERE user_id IS NOT NULL)
SELECT topic,
       CASE WHEN day > 20241101 AND day <= 20250531 THEN day ELSE 19700101 END AS date_id,
       count(DISTINCT user_id)::BIGINT AS users,
       count(*)::BIGINT AS events
FROM d GROUP BY ALL
