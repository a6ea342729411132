-- Activity rows per customer and action kind.
SELECT customer_id, action_id, CAST(count(*) AS BIGINT) AS rows FROM user_activity_log GROUP BY ALL
