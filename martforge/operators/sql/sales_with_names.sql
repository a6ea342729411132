-- Daily sales with the most frequent name of every id; all columns but the price.
WITH item_names AS (SELECT item_id, item_name, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, item_name) AS r
                    FROM user_order_log WHERE item_name IS NOT NULL GROUP BY 1, 2),
city_names AS (SELECT city_id, city_name, row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, city_name) AS r
               FROM user_order_log WHERE city_name IS NOT NULL GROUP BY 1, 2),
category_names AS (SELECT category_id, category_name, row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_name) AS r
                   FROM price_log WHERE category_name IS NOT NULL GROUP BY 1, 2),
customer_names AS (SELECT customer_id, first_name, last_name,
                          row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, first_name, last_name) AS r
                   FROM user_order_log WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2, 3),
cities AS (SELECT customer_id, max(city_id) AS city_id FROM user_order_log GROUP BY 1),
categories AS (SELECT item_id, category_id, row_number() OVER (PARTITION BY item_id ORDER BY datetime DESC, category_id DESC NULLS LAST) AS r
               FROM price_log WHERE datetime IS NOT NULL),
sales AS (SELECT date_time::DATE AS fact_date, item_id, customer_id, sum(quantity)::BIGINT AS quantity, sum(payment_amount)::DECIMAL(24,2) AS payment_amount
          FROM user_order_log WHERE date_time IS NOT NULL GROUP BY ALL)
SELECT s.fact_date, s.item_id, i.item_name, g.category_id, gn.category_name, s.customer_id, c.first_name, c.last_name,
       t.city_id, tn.city_name, s.quantity, s.payment_amount
FROM sales s
LEFT JOIN item_names i ON i.item_id = s.item_id AND i.r = 1
LEFT JOIN categories g ON g.item_id = s.item_id AND g.r = 1
LEFT JOIN category_names gn ON gn.category_id = g.category_id AND gn.r = 1
LEFT JOIN customer_names c ON c.customer_id = s.customer_id AND c.r = 1
LEFT JOIN cities t ON t.customer_id = s.customer_id
LEFT JOIN city_names tn ON tn.city_id = t.city_id AND tn.r = 1
