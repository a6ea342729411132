-- Repeated ids, and the NULL id if present, with their number of rows.
SELECT id, CASE WHEN id IS NULL THEN 'null' ELSE 'repeated' END AS reason, count(*) AS occurrences
FROM user_order_log GROUP BY id HAVING id IS NULL OR count(*) > 1
