-- Prod snapshot of the order log: time, customer, quantity and payment of every stage row.
SELECT date_time, customer_id, quantity, payment_amount FROM user_order_log
