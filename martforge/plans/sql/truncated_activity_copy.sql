-- Columns of the truncated activity table, in table order, with no rows left.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, CAST(row_count AS BIGINT) AS row_count FROM (VALUES (1, 'id', 'bigint', 0), (2, 'uniq_id', 'string', 0), (3, 'date_time', 'timestamp_ntz', 0),
                      (4, 'action_id', 'bigint', 0), (5, 'customer_id', 'bigint', 0), (6, 'quantity', 'bigint', 0))
       AS t(position, column_name, data_type, row_count)
