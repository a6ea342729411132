-- Distinct customer, name and city combinations.
SELECT DISTINCT customer_id, first_name, last_name, city_id FROM user_order_log
