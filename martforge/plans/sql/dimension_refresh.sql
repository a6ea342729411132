-- Row counts of the rebuilt calendar, customer and item dimensions.
SELECT 'd_calendar' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT CAST(date_time AS DATE) FROM user_order_log)
UNION ALL SELECT 'd_customer', count(*) FROM (SELECT DISTINCT customer_id, first_name, last_name FROM user_order_log)
UNION ALL SELECT 'd_item', count(*) FROM (SELECT DISTINCT item_id, item_name FROM user_order_log)
