-- Order rows present more than once (all columns equal).
SELECT id, uniq_id, date_time, copies FROM (
  SELECT id, uniq_id, date_time, city_id, city_name, customer_id, first_name, item_id, item_name,
         last_name, payment_amount, quantity, count(*) AS copies
  FROM user_order_log GROUP BY ALL HAVING count(*) > 1)
