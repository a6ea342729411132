-- Distinct item id and name pairs, NULLs kept.
SELECT DISTINCT item_id, item_name FROM user_order_log
