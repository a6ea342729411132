-- Each dated order line with the observed-calendar key of its day.
WITH days AS (SELECT DISTINCT CAST(date_time AS DATE) AS fact_date FROM user_order_log),
cal AS (SELECT fact_date, CAST(row_number() OVER (ORDER BY fact_date ASC NULLS LAST) AS INTEGER) AS date_id FROM days)
SELECT o.id, o.date_time, c.date_id
FROM user_order_log o JOIN cal c ON CAST(o.date_time AS DATE) = c.fact_date
