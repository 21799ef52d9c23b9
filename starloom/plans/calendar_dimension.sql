-- Every day within 3000 days of the as-of day 2025-05-31, plus the 19700101 sentinel.
WITH days AS (
  SELECT CAST(d AS DATE) AS full_date
  FROM generate_series(TIMESTAMP '2025-05-31' - INTERVAL 3000 DAY, TIMESTAMP '2025-05-31' + INTERVAL 3000 DAY, INTERVAL 1 DAY) t(d))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
       CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
       dayname(full_date) AS weekday
FROM days
UNION ALL
SELECT 19700101, DATE '1970-01-01', 1, 1, 1, 1970, NULL
