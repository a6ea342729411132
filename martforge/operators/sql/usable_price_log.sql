-- Price rows that carry a start time, an item and a price.
SELECT * FROM price_log WHERE datetime IS NOT NULL AND item_id IS NOT NULL AND price IS NOT NULL
