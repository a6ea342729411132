WITH bought AS (SELECT DISTINCT customer_id, item_id FROM user_order_log WHERE customer_id IS NOT NULL AND item_id IS NOT NULL),
pairs AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS customers
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY customers DESC, other_item_id)::INT AS rank, other_item_id, customers
FROM pairs QUALIFY rank <= 10
