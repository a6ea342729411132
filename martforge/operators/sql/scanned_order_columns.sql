-- Listed columns of the stored order log.
SELECT customer_id, item_id, payment_amount FROM user_order_log
