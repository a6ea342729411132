-- Order lines that carry both a city id and a city name.
SELECT id, city_id, city_name FROM user_order_log WHERE city_id IS NOT NULL AND city_name IS NOT NULL
