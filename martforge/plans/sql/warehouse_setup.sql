-- Stored columns of the three stage tables with each table's row count.
WITH cols AS (SELECT * FROM (VALUES
    ('user_order_log', 1, 'id', 'bigint'), ('user_order_log', 2, 'uniq_id', 'string'),
    ('user_order_log', 3, 'date_time', 'timestamp_ntz'), ('user_order_log', 4, 'city_id', 'int'),
    ('user_order_log', 5, 'city_name', 'string'), ('user_order_log', 6, 'customer_id', 'bigint'),
    ('user_order_log', 7, 'first_name', 'string'), ('user_order_log', 8, 'item_id', 'int'),
    ('user_order_log', 9, 'item_name', 'string'), ('user_order_log', 10, 'last_name', 'string'),
    ('user_order_log', 11, 'payment_amount', 'decimal(14,2)'), ('user_order_log', 12, 'quantity', 'bigint'),
    ('user_activity_log', 1, 'id', 'bigint'), ('user_activity_log', 2, 'uniq_id', 'string'),
    ('user_activity_log', 3, 'date_time', 'timestamp_ntz'), ('user_activity_log', 4, 'action_id', 'bigint'),
    ('user_activity_log', 5, 'customer_id', 'bigint'), ('user_activity_log', 6, 'quantity', 'bigint'),
    ('customer_research', 1, 'date_id', 'timestamp_ntz'), ('customer_research', 2, 'category_id', 'int'),
    ('customer_research', 3, 'geo_id', 'int'), ('customer_research', 4, 'sales_qty', 'int'),
    ('customer_research', 5, 'sales_amt', 'decimal(14,2)')) AS t(table_name, position, column_name, data_type)),
counts AS (SELECT 'user_order_log' AS table_name, count(*) AS row_count FROM user_order_log
           UNION ALL SELECT 'user_activity_log', count(*) FROM user_activity_log
           UNION ALL SELECT 'customer_research', count(*) FROM customer_research)
SELECT c.table_name, CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type, n.row_count
FROM cols c JOIN counts n USING (table_name)
