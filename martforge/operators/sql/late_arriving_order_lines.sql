-- Order rows dated before the latest time among rows with a smaller id.
WITH w AS (SELECT id, date_time,
                  max(date_time) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
           FROM user_order_log)
SELECT id, date_time, prior_max,
       CAST(date_diff('day', CAST(date_time AS DATE), CAST(prior_max AS DATE)) AS INTEGER) AS days_late
FROM w WHERE date_time IS NOT NULL AND CAST(date_time AS DATE) < CAST(prior_max AS DATE)
