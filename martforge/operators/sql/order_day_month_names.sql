-- Padded long and three-letter short month names of every order day.
SELECT DISTINCT CAST(date_time AS DATE) AS fact_date,
       rpad(monthname(date_time), 9, ' ') AS month_long,
       left(monthname(date_time), 3) AS month_short
FROM user_order_log WHERE date_time IS NOT NULL
