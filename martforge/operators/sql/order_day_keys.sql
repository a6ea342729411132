-- YYYYMMDD key of every order day.
SELECT DISTINCT CAST(date_time AS DATE) AS fact_date,
       CAST(year(date_time) * 10000 + month(date_time) * 100 + day(date_time) AS INTEGER) AS date_key
FROM user_order_log WHERE date_time IS NOT NULL
