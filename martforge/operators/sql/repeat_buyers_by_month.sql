-- Per month, buyers and the buyers whose next order day follows one of their days in the month within 30 days.
WITH days AS (SELECT DISTINCT customer_id, CAST(date_time AS DATE) AS d FROM user_order_log
              WHERE customer_id IS NOT NULL AND date_time IS NOT NULL),
     n AS (SELECT *, lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS nd FROM days),
     cm AS (SELECT year(d) AS year_num, month(d) AS month_num, customer_id,
                   bool_or(nd IS NOT NULL AND date_diff('day', d, nd) <= 30) AS again
            FROM n GROUP BY ALL)
SELECT CAST(year_num AS INTEGER) AS year_num, CAST(month_num AS INTEGER) AS month_num, count(*) AS buyers,
       CAST(count(*) FILTER (WHERE again) AS BIGINT) AS repeat_buyers
FROM cm GROUP BY ALL
