-- Exact mean of per-line unit prices per item, rounded half away from zero to cents.
WITH usable AS (SELECT item_id, CAST(abs(quantity) AS HUGEINT) AS aq,
                       CAST(round(payment_amount * 100) AS HUGEINT) * sign(quantity) AS cents
                FROM user_order_log WHERE quantity IS NOT NULL AND quantity <> 0 AND payment_amount IS NOT NULL),
byq AS (SELECT item_id, aq, sum(cents) AS s, count(*) AS c FROM usable GROUP BY ALL),
grp AS (SELECT item_id, list_reduce(list(aq), lambda a, b: lcm(a, b)) AS l, CAST(sum(c) AS HUGEINT) AS n
        FROM byq GROUP BY ALL),
num AS (SELECT b.item_id, sum(b.s * (g.l // b.aq)) AS nn, any_value(g.l * g.n) AS mm, any_value(g.n) AS n
        FROM byq b JOIN grp g ON b.item_id IS NOT DISTINCT FROM g.item_id GROUP BY ALL),
items AS (SELECT DISTINCT item_id FROM user_order_log)
SELECT i.item_id,
       CAST(CAST(CASE WHEN nn >= 0 THEN (2 * nn + mm) // (2 * mm) ELSE -((-2 * nn + mm) // (2 * mm)) END
                 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(14, 2)) AS avg_price,
       CAST(coalesce(n, 0) AS BIGINT) AS lines
FROM items i LEFT JOIN num u ON i.item_id IS NOT DISTINCT FROM u.item_id
