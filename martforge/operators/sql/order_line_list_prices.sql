-- Each order line with the list price of its item in force at its time.
WITH ord AS (SELECT *, row_number() OVER () AS rid FROM user_order_log),
changes AS (SELECT item_id, datetime, max(price) AS price FROM price_log
                 WHERE datetime IS NOT NULL AND item_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
ranked AS (SELECT o.rid, c.price,
                  row_number() OVER (PARTITION BY o.rid ORDER BY c.datetime DESC) AS r
           FROM ord o JOIN changes c ON o.item_id = c.item_id AND c.datetime <= o.date_time)
SELECT o.id, o.item_id, o.date_time, r.price AS list_price
FROM ord o LEFT JOIN ranked r ON o.rid = r.rid AND r.r = 1
