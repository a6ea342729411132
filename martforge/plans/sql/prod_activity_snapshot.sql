-- Prod snapshot of the activity log: time and customer of every stage row.
SELECT date_time, customer_id FROM user_activity_log
