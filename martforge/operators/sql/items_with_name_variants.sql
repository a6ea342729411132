-- Items whose order lines carry more than one name.
WITH n AS (SELECT item_id, item_name, count(*) AS c FROM user_order_log WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT item_id, count(*) AS names, CAST(sum(c) AS BIGINT) AS lines FROM n GROUP BY item_id HAVING count(*) > 1
