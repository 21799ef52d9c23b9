-- Lateness of parseable records per topic, UTC broker day and bucket.
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value, broker_ts FROM app_events),
     p AS (SELECT topic, broker_ts, try(decode(value)) AS m FROM r),
     j AS (SELECT topic, broker_ts,
                  CASE WHEN json_type(m, '$._ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(m, '$._ts') AS BIGINT) END AS ts
           FROM p WHERE m IS NOT NULL AND json_valid(m) AND json_type(m) = 'OBJECT'),
     l AS (SELECT topic, CAST(timezone('UTC', broker_ts) AS DATE) AS broker_day, ts,
                  epoch_ms(broker_ts) - ts AS lag FROM j)
SELECT topic, broker_day,
       CASE WHEN ts IS NULL THEN 'no_ts'
            WHEN lag < -300000 THEN 'ahead'
            WHEN lag < 3600000 THEN 'under_1h'
            WHEN lag < 86400000 THEN '1h_to_1d'
            WHEN lag < 604800000 THEN '1d_to_7d'
            ELSE 'over_7d' END AS bucket,
       count(*)::BIGINT AS records,
       CAST(trunc(max(lag) / 1000.0) AS BIGINT) AS max_lag_s
FROM l GROUP BY ALL
