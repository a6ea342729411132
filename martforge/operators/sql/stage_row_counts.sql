-- Row count of each stage table.
SELECT 'user_order_log' AS table_name, count(*) AS row_count FROM user_order_log
UNION ALL SELECT 'user_activity_log', count(*) FROM user_activity_log
UNION ALL SELECT 'customer_research', count(*) FROM customer_research
