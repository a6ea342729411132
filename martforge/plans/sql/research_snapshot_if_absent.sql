-- The research snapshot created once from all stage rows.
SELECT date_id, category_id, geo_id, sales_qty, sales_amt FROM customer_research
