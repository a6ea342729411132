-- Per calendar day: order lines and revenue next to actions, clicks and active customers.
WITH days AS (SELECT DISTINCT CAST(date_time AS DATE) AS fact_date FROM user_order_log),
cal AS (SELECT fact_date, CAST(row_number() OVER (ORDER BY fact_date ASC NULLS LAST) AS INTEGER) AS date_id FROM days),
o AS (SELECT CAST(date_time AS DATE) AS d, count(*) AS n, CAST(sum(payment_amount) AS DECIMAL(24, 2)) AS p
      FROM user_order_log WHERE date_time IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(date_time AS DATE) AS d, count(*) AS n, CAST(sum(quantity) AS BIGINT) AS clicks,
             count(DISTINCT customer_id) AS cust
      FROM user_activity_log WHERE date_time IS NOT NULL GROUP BY 1)
SELECT c.date_id, c.fact_date, coalesce(o.n, 0) AS order_lines, o.p AS payment_amount,
       coalesce(a.n, 0) AS actions, a.clicks, coalesce(a.cust, 0) AS active_customers
FROM cal c LEFT JOIN o ON c.fact_date = o.d LEFT JOIN a ON c.fact_date = a.d
WHERE c.fact_date IS NOT NULL
