-- Daily sales fact whose price is the exact mean list price of the group's priced lines.
WITH ord AS (SELECT *, row_number() OVER () AS rid FROM user_order_log),
changes AS (SELECT item_id, datetime, max(price) AS price FROM price_log
                 WHERE datetime IS NOT NULL AND item_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
ranked AS (SELECT o.rid, c.price,
                  row_number() OVER (PARTITION BY o.rid ORDER BY c.datetime DESC) AS r
           FROM ord o JOIN changes c ON o.item_id = c.item_id AND c.datetime <= o.date_time),
lines AS (SELECT CAST(o.date_time AS DATE) AS d, o.item_id, o.customer_id, o.quantity, o.payment_amount,
                 CAST(round(r.price * 100) AS HUGEINT) AS lp
          FROM ord o LEFT JOIN ranked r ON o.rid = r.rid AND r.r = 1
          WHERE o.date_time IS NOT NULL),
days AS (SELECT DISTINCT CAST(date_time AS DATE) AS fact_date FROM user_order_log),
cal AS (SELECT fact_date, CAST(row_number() OVER (ORDER BY fact_date ASC NULLS LAST) AS INTEGER) AS date_id FROM days),
g AS (SELECT d, item_id, customer_id, sum(lp) AS s, count(lp) AS n, CAST(sum(quantity) AS BIGINT) AS quantity,
             CAST(sum(payment_amount) AS DECIMAL(24, 2)) AS payment_amount FROM lines GROUP BY ALL)
SELECT c.date_id, g.item_id, g.customer_id,
       CASE WHEN n = 0 THEN NULL ELSE CAST(CAST(CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n)
                                                     ELSE -((-2 * s + n) // (2 * n)) END AS DECIMAL(18, 0))
                                           * 0.01 AS DECIMAL(14, 2)) END AS price,
       g.quantity, g.payment_amount
FROM g JOIN cal c ON g.d = c.fact_date
