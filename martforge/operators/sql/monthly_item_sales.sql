-- Lines, quantity, revenue and distinct buyers per month and item.
SELECT CAST(year(date_time) AS INTEGER) AS year_num, CAST(month(date_time) AS INTEGER) AS month_num, item_id,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(payment_amount) AS DECIMAL(24, 2)) AS payment_amount, count(DISTINCT customer_id) AS customers
FROM user_order_log WHERE date_time IS NOT NULL GROUP BY ALL
