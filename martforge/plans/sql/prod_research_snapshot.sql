-- Prod snapshot of the research table: all five columns of every stage row.
SELECT date_id, category_id, geo_id, sales_qty, sales_amt FROM customer_research
