-- Totals of the daily sales fact next to the totals of the dated order rows.
WITH days AS (SELECT DISTINCT CAST(date_time AS DATE) AS fact_date FROM user_order_log),
fact AS (SELECT CAST(date_time AS DATE) d, item_id, customer_id, sum(quantity) q, sum(payment_amount) p
         FROM user_order_log WHERE date_time IS NOT NULL GROUP BY ALL),
f AS (SELECT count(*) AS fact_rows, CAST(sum(q) AS BIGINT) AS fact_quantity,
             CAST(sum(p) AS DECIMAL(38, 2)) AS fact_payment FROM fact),
l AS (SELECT count(*) AS log_lines, CAST(sum(quantity) AS BIGINT) AS log_quantity,
             CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS log_payment
      FROM user_order_log WHERE date_time IS NOT NULL)
SELECT fact_rows, log_lines, fact_quantity, log_quantity, fact_payment, log_payment,
       (fact_quantity IS NOT DISTINCT FROM log_quantity AND fact_payment IS NOT DISTINCT FROM log_payment) AS balanced
FROM f, l
