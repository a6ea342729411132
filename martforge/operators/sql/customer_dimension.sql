-- Distinct customer name spellings with the customer's highest city id (none for a NULL customer).
WITH spellings AS (SELECT DISTINCT customer_id, first_name, last_name FROM user_order_log),
top_city AS (SELECT customer_id, max(city_id) AS city_id FROM user_order_log
             WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, s.first_name, s.last_name, t.city_id
FROM spellings s LEFT JOIN top_city t ON s.customer_id = t.customer_id
