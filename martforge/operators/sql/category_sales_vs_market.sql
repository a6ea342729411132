-- Own monthly revenue per item category next to the market amount from research.
WITH latest AS (SELECT item_id, category_id,
                       row_number() OVER (PARTITION BY item_id ORDER BY datetime DESC, category_id DESC NULLS LAST) AS r
                FROM price_log WHERE datetime IS NOT NULL AND item_id IS NOT NULL),
own AS (SELECT CAST(year(o.date_time) AS INTEGER) AS y, CAST(month(o.date_time) AS INTEGER) AS m, l.category_id AS c,
               CAST(sum(o.payment_amount) AS DECIMAL(24, 2)) AS own_amount
        FROM user_order_log o LEFT JOIN latest l ON o.item_id = l.item_id AND l.r = 1
        WHERE o.date_time IS NOT NULL GROUP BY ALL),
mkt AS (SELECT CAST(year(date_id) AS INTEGER) AS y, CAST(month(date_id) AS INTEGER) AS m, category_id AS c,
               CAST(sum(sales_amt) AS DECIMAL(24, 2)) AS market_amount
        FROM customer_research WHERE date_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(own.y, mkt.y) AS year_num, coalesce(own.m, mkt.m) AS month_num,
       CASE WHEN own.y IS NOT NULL THEN own.c ELSE mkt.c END AS category_id,
       own.own_amount, mkt.market_amount,
       CASE WHEN mkt.market_amount <> 0 THEN CAST(own.own_amount AS DOUBLE) / CAST(mkt.market_amount AS DOUBLE) END AS share
FROM own FULL OUTER JOIN mkt ON own.y = mkt.y AND own.m = mkt.m AND own.c IS NOT DISTINCT FROM mkt.c
