-- One row per monthly run: calendar days, sales groups and payment seen up to the end of the month.
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2021-12-01', INTERVAL 1 MONTH)) AS DATE) AS run_month),
days AS (SELECT DISTINCT CAST(date_time AS DATE) AS d FROM user_order_log WHERE date_time IS NOT NULL),
groups AS (SELECT CAST(date_time AS DATE) AS d, item_id, customer_id, sum(payment_amount) AS p
           FROM user_order_log WHERE date_time IS NOT NULL GROUP BY ALL)
SELECT m.run_month,
       (SELECT count(*) FROM days WHERE d < m.run_month + INTERVAL 1 MONTH) AS calendar_rows,
       (SELECT count(*) FROM groups WHERE d < m.run_month + INTERVAL 1 MONTH) AS sales_rows,
       (SELECT CAST(sum(p) AS DECIMAL(24, 2)) FROM groups WHERE d < m.run_month + INTERVAL 1 MONTH) AS payment_amount
FROM months m
