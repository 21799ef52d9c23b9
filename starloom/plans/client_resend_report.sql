-- Identical message bytes delivered at several offsets, per topic.
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM app_events),
     v AS (SELECT topic, value, count(*) AS copies
           FROM r WHERE value IS NOT NULL AND octet_length(value) > 0
           GROUP BY topic, value)
SELECT topic,
       sum(copies)::BIGINT AS records,
       count(*)::BIGINT AS distinct_messages,
       (count(*) FILTER (WHERE copies >= 2))::BIGINT AS resent_messages,
       (sum(copies) - count(*))::BIGINT AS extra_copies
FROM v GROUP BY topic
