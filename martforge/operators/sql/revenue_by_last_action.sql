WITH actions AS (
  SELECT customer_id, date_time, max(action_id) AS activity_id
  FROM user_activity_log WHERE customer_id IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL
)
SELECT year(o.date_time)::INT AS year_num, month(o.date_time)::INT AS month_num, a.activity_id,
       count(*) AS lines, sum(o.payment_amount)::DECIMAL(24,2) AS payment_amount
FROM (SELECT * FROM user_order_log WHERE date_time IS NOT NULL) o
ASOF LEFT JOIN actions a ON o.customer_id = a.customer_id AND o.date_time >= a.date_time
GROUP BY ALL
