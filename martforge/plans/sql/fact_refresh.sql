-- Row counts of the rebuilt activity and daily sales facts.
WITH days AS (SELECT DISTINCT CAST(date_time AS DATE) AS d FROM user_order_log WHERE date_time IS NOT NULL)
SELECT 'f_activity' AS table_name, count(*) AS row_count FROM (
  SELECT DISTINCT a.action_id, CAST(a.date_time AS DATE)
  FROM user_activity_log a JOIN days ON CAST(a.date_time AS DATE) = days.d)
UNION ALL SELECT 'f_daily_sales', count(*) FROM (
  SELECT DISTINCT CAST(date_time AS DATE), item_id, customer_id FROM user_order_log WHERE date_time IS NOT NULL)
