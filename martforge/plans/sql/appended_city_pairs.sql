-- The city table after appending the order log's city pairs twice: every pair twice.
WITH p AS (SELECT DISTINCT city_id, city_name FROM user_order_log WHERE city_id IS NOT NULL AND city_name IS NOT NULL)
SELECT * FROM p UNION ALL SELECT * FROM p
