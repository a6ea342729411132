WITH events AS (
  SELECT customer_id, date_time, 1 AS a, quantity AS c, 0 AS o, NULL AS p FROM user_activity_log WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
  UNION ALL
  SELECT customer_id, date_time, 0, NULL, 1, payment_amount FROM user_order_log WHERE customer_id IS NOT NULL AND date_time IS NOT NULL),
spaced AS (SELECT *, coalesce(date_time > lag(date_time) OVER w + INTERVAL 30 MINUTE, true)::INT AS begins FROM events WINDOW w AS (PARTITION BY customer_id ORDER BY date_time)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY date_time RANGE UNBOUNDED PRECEDING) AS visit FROM spaced)
SELECT customer_id, min(date_time) AS started_at, max(date_time) AS ended_at, sum(a)::BIGINT AS actions, coalesce(sum(c), 0)::BIGINT AS clicks,
       sum(o)::BIGINT AS order_lines, coalesce(sum(p), 0)::DECIMAL(24,2) AS payment_amount
FROM numbered GROUP BY customer_id, visit
