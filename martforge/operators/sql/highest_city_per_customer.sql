-- Largest city id per customer (NULL customer is one group).
SELECT customer_id, max(city_id) AS max_city_id FROM user_order_log GROUP BY customer_id
