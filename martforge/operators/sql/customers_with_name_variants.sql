-- Customers with more than one (first_name, last_name) spelling.
WITH s AS (SELECT customer_id, first_name, last_name, count(*) AS n FROM user_order_log
           WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS lines FROM s
GROUP BY customer_id HAVING count(*) > 1
