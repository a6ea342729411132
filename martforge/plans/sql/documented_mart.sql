-- Rows and totals of the eight tables of the star schema with YYYYMMDD date keys.
WITH days AS (SELECT date_time::DATE AS d FROM user_order_log UNION SELECT date_time::DATE FROM user_activity_log
              UNION SELECT date_id::DATE FROM customer_research),
activity AS (SELECT action_id, date_time::DATE AS d, sum(quantity) AS q FROM user_activity_log WHERE date_time IS NOT NULL GROUP BY ALL),
sales AS (SELECT date_time::DATE AS d, item_id, customer_id, sum(quantity) AS q, sum(payment_amount) AS a
          FROM user_order_log WHERE date_time IS NOT NULL GROUP BY ALL),
research AS (SELECT date_id::DATE AS d, category_id, geo_id, sum(sales_qty) AS q, sum(sales_amt) AS a FROM customer_research GROUP BY ALL)
SELECT table_name, n::BIGINT AS row_count, q::BIGINT AS quantity, a::DECIMAL(38,2) AS amount FROM (
  SELECT 'd_calendar' AS table_name, count(*) AS n, NULL AS q, NULL AS a FROM days WHERE d IS NOT NULL
  UNION ALL SELECT 'd_customer', count(*), NULL, NULL FROM (SELECT DISTINCT customer_id, first_name, last_name FROM user_order_log)
  UNION ALL SELECT 'd_item', count(*), NULL, NULL FROM (SELECT DISTINCT item_id, item_name FROM user_order_log)
  UNION ALL SELECT 'd_city', count(*), NULL, NULL FROM (SELECT DISTINCT city_id, city_name FROM user_order_log WHERE city_id IS NOT NULL AND city_name IS NOT NULL)
  UNION ALL SELECT 'd_category', count(*), NULL, NULL FROM (SELECT DISTINCT category_id, category_name FROM price_log)
  UNION ALL SELECT 'f_activity', count(*), sum(q), NULL FROM activity
  UNION ALL SELECT 'f_daily_sales', count(*), sum(q), sum(a) FROM sales
  UNION ALL SELECT 'f_research', count(*), sum(q), sum(a) FROM research)
