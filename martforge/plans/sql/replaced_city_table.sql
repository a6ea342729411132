-- The stored city table after replacing it with the order log's city pairs.
SELECT DISTINCT city_id, city_name FROM user_order_log WHERE city_id IS NOT NULL AND city_name IS NOT NULL
