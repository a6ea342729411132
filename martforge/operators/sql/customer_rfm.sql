WITH c AS (SELECT customer_id, max(date_time)::DATE AS last_day, count(DISTINCT date_time::DATE) AS order_days,
                  coalesce(sum(payment_amount), 0)::DECIMAL(24,2) AS payment_amount
           FROM user_order_log WHERE customer_id IS NOT NULL AND date_time IS NOT NULL GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY payment_amount) - 1) // count(*) OVER ())::INT AS m_score
FROM c
