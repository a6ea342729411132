-- Quantity and payment per item, customer and city.
SELECT item_id, customer_id, city_id, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(payment_amount) AS DECIMAL(24, 2)) AS payment_amount
FROM user_order_log GROUP BY ALL
