-- Distinct users who saw, clicked and bought each offer package per production tenant.
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM app_events),
     p AS (SELECT topic, try(decode(value)) AS m FROM r),
     e AS (SELECT topic,
                  json_extract_string(m, '$.userProperty.user_id') AS user_id,
                  json_extract_string(m, '$.eventName') AS event_name,
                  json_extract_string(m, '$.eventData.pack_name') AS package_name
           FROM p
           WHERE m IS NOT NULL AND json_valid(m) AND json_type(m) = 'OBJECT'
             AND NOT list_contains(string_split(topic, '.'), 'test')
             AND json_type(m, '$.userProperty') = 'OBJECT')
SELECT topic, package_name,
       (count(DISTINCT user_id) FILTER (WHERE event_name = 'iap_show'))::BIGINT AS shown,
       (count(DISTINCT user_id) FILTER (WHERE event_name = 'iap_click'))::BIGINT AS clicked,
       (count(DISTINCT user_id) FILTER (WHERE event_name = 'iap_purchase'))::BIGINT AS bought
FROM e
WHERE user_id IS NOT NULL AND event_name IN ('iap_show', 'iap_click', 'iap_purchase')
GROUP BY topic, package_name
