-- Monthly revenue and buyers per customer city (the customer's highest city id).
WITH city AS (SELECT customer_id, max(city_id) AS city_id FROM user_order_log
              WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(year(o.date_time) AS INTEGER) AS year_num, CAST(month(o.date_time) AS INTEGER) AS month_num,
       c.city_id, count(*) AS lines, CAST(sum(o.payment_amount) AS DECIMAL(24, 2)) AS payment_amount,
       count(DISTINCT o.customer_id) AS customers
FROM user_order_log o LEFT JOIN city c ON o.customer_id = c.customer_id
WHERE o.date_time IS NOT NULL GROUP BY ALL
