SELECT 'customer_research' AS table_name, 'category_id' AS column_name, category_id::BIGINT AS missing_id, count(*) AS row_count
FROM customer_research WHERE category_id NOT IN (SELECT category_id FROM price_log WHERE category_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'customer_research', 'geo_id', geo_id, count(*) FROM customer_research
WHERE geo_id NOT IN (SELECT city_id FROM user_order_log WHERE city_id IS NOT NULL AND city_name IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'user_order_log', 'item_id', item_id, count(*) FROM user_order_log
WHERE item_id NOT IN (SELECT item_id FROM price_log WHERE item_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'user_activity_log', 'customer_id', customer_id, count(*) FROM user_activity_log
WHERE customer_id NOT IN (SELECT customer_id FROM user_order_log WHERE customer_id IS NOT NULL) GROUP BY ALL
