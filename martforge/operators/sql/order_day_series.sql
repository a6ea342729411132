-- Every day between the first and last order day, flagged when it has orders.
WITH days AS (SELECT DISTINCT CAST(date_time AS DATE) AS d FROM user_order_log WHERE date_time IS NOT NULL),
series AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS fact_date FROM days)
SELECT s.fact_date, (d.d IS NOT NULL) AS has_orders FROM series s LEFT JOIN days d ON s.fact_date = d.d
