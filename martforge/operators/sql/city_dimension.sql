-- Distinct city id and name pairs where both are present.
SELECT DISTINCT city_id, city_name FROM user_order_log WHERE city_id IS NOT NULL AND city_name IS NOT NULL
