-- Distinct category id and name pairs of the price log.
SELECT DISTINCT category_id, category_name FROM price_log
