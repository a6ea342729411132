-- Observed calendar: one row per distinct order day (NULL day last), numbered in date order.
WITH days AS (SELECT DISTINCT CAST(date_time AS DATE) AS fact_date FROM user_order_log)
SELECT CAST(row_number() OVER (ORDER BY fact_date ASC NULLS LAST) AS INTEGER) AS date_id,
       fact_date,
       CAST(day(fact_date) AS INTEGER) AS day_num,
       CAST(month(fact_date) AS INTEGER) AS month_num,
       rpad(monthname(fact_date), 9, ' ') AS month_name,
       CAST(year(fact_date) AS INTEGER) AS year_num
FROM days
