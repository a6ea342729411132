-- Row counts of the three prod snapshots (one per stage row).
SELECT 'customer_research' AS table_name, count(*) AS row_count FROM customer_research
UNION ALL SELECT 'user_activity_log', count(*) FROM user_activity_log
UNION ALL SELECT 'user_order_log', count(*) FROM user_order_log
