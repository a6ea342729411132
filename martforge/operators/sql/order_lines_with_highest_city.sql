-- Every order line with the largest city id of its customer.
WITH top_city AS (SELECT customer_id, max(city_id) AS m FROM user_order_log
                  WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT o.id, o.customer_id, o.city_id, t.m AS max_city_id
FROM user_order_log o LEFT JOIN top_city t ON o.customer_id = t.customer_id
