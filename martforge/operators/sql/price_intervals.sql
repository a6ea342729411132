-- Per item, validity intervals of each price change (highest price of a change time).
WITH changes AS (SELECT item_id, datetime, max(price) AS price FROM price_log
                 WHERE datetime IS NOT NULL AND item_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT item_id, datetime AS valid_from,
       lead(datetime) OVER (PARTITION BY item_id ORDER BY datetime) AS valid_to, price
FROM changes
