-- Gap-free calendar from the first to the last order day, keyed by days since the first day.
WITH b AS (SELECT min(CAST(date_time AS DATE)) AS lo, max(CAST(date_time AS DATE)) AS hi FROM user_order_log),
s AS (SELECT lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS fact_date FROM b)
SELECT CAST(date_diff('day', lo, fact_date) + 1 AS INTEGER) AS date_id, fact_date,
       CAST(day(fact_date) AS INTEGER) AS day_num, CAST(month(fact_date) AS INTEGER) AS month_num,
       left(monthname(fact_date), 3) AS month_name, CAST(year(fact_date) AS INTEGER) AS year_num
FROM s
