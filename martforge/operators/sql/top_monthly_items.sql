-- The ten items with the highest revenue per month (ties by item id).
WITH per AS (SELECT CAST(year(date_time) AS INTEGER) AS year_num, CAST(month(date_time) AS INTEGER) AS month_num,
                    item_id, CAST(sum(payment_amount) AS DECIMAL(24, 2)) AS payment_amount
             FROM user_order_log WHERE date_time IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year_num, month_num
                                        ORDER BY payment_amount DESC, item_id) AS INTEGER) AS rank
      FROM per WHERE payment_amount IS NOT NULL)
SELECT year_num, month_num, rank, item_id, payment_amount FROM r WHERE rank <= 10
