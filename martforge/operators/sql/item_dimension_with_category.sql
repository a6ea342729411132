-- Items with the category of their latest dated price row (ties: greatest category, NULL lowest).
WITH ranked AS (
  SELECT item_id, category_id,
         row_number() OVER (PARTITION BY item_id ORDER BY datetime DESC, category_id DESC NULLS LAST) AS r
  FROM price_log WHERE datetime IS NOT NULL AND item_id IS NOT NULL),
items AS (SELECT DISTINCT item_id, item_name FROM user_order_log)
SELECT i.item_id, i.item_name, r.category_id
FROM items i LEFT JOIN ranked r ON i.item_id = r.item_id AND r.r = 1
