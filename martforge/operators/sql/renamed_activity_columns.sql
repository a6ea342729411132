-- Activity log columns selected, reordered and renamed.
SELECT action_id AS activity_id, date_time, customer_id FROM user_activity_log
