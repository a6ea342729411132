WITH prices AS (SELECT item_id, datetime, max(price) AS price FROM price_log
                WHERE datetime IS NOT NULL AND item_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
changes AS (SELECT item_id, datetime AS changed_at, lag(price) OVER (PARTITION BY item_id ORDER BY datetime) AS old_price, price AS new_price FROM prices)
SELECT c.*,
       coalesce(sum(o.quantity) FILTER (o.date_time < c.changed_at), 0)::BIGINT AS quantity_before,
       coalesce(sum(o.payment_amount) FILTER (o.date_time < c.changed_at), 0)::DECIMAL(24,2) AS payment_before,
       coalesce(sum(o.quantity) FILTER (o.date_time >= c.changed_at), 0)::BIGINT AS quantity_after,
       coalesce(sum(o.payment_amount) FILTER (o.date_time >= c.changed_at), 0)::DECIMAL(24,2) AS payment_after
FROM (SELECT * FROM changes WHERE old_price <> new_price) c
LEFT JOIN user_order_log o ON o.item_id = c.item_id AND o.date_time >= c.changed_at - INTERVAL 7 DAY AND o.date_time < c.changed_at + INTERVAL 7 DAY
GROUP BY ALL
