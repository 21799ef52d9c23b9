-- One row per second of the day with its part of day.
SELECT CAST(s AS INTEGER) AS time_id,
       CAST(s // 3600 AS INTEGER) AS hour,
       CAST((s % 3600) // 60 AS INTEGER) AS minute,
       CAST(s % 60 AS INTEGER) AS second,
       CASE WHEN s // 3600 BETWEEN 5 AND 11 THEN 'Morning'
            WHEN s // 3600 BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN s // 3600 BETWEEN 17 AND 20 THEN 'Evening'
            ELSE 'Night' END AS time_of_day
FROM range(86400) t(s)
