-- Market quantity and amount per YYYYMMDD day, category and city.
SELECT CAST(year(date_id) * 10000 + month(date_id) * 100 + day(date_id) AS INTEGER) AS date_id,
       category_id, geo_id, CAST(sum(sales_qty) AS BIGINT) AS quantity,
       CAST(sum(sales_amt) AS DECIMAL(24, 2)) AS amount
FROM customer_research GROUP BY 1, 2, 3
