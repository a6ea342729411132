-- Order lines whose city differs from the same customer's previous line (by time, id, city).
WITH lines AS (SELECT DISTINCT customer_id, date_time, id, city_id FROM user_order_log
               WHERE customer_id IS NOT NULL AND date_time IS NOT NULL AND city_id IS NOT NULL),
     w AS (SELECT *, lag(city_id) OVER (PARTITION BY customer_id ORDER BY date_time, id, city_id) AS from_city_id
           FROM lines)
SELECT customer_id, date_time AS moved_at, CAST(date_time AS DATE) AS move_day, from_city_id, city_id AS to_city_id
FROM w WHERE from_city_id IS NOT NULL AND from_city_id <> city_id
