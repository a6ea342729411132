-- Order rows breaking a stage rule, once per rule.
WITH rep AS (SELECT id FROM user_order_log GROUP BY id HAVING count(*) > 1),
flags AS (
  SELECT o.id,
         coalesce(length(city_name) > 100, false) OR coalesce(length(first_name) > 100, false)
           OR coalesce(length(last_name) > 100, false) OR coalesce(length(item_name) > 100, false) AS long_text,
         uniq_id IS NOT NULL AND NOT regexp_full_match(uniq_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') AS bad_uuid,
         r.id IS NOT NULL AS repeated
  FROM user_order_log o LEFT JOIN rep r ON o.id = r.id)
SELECT id, 'text_too_long' AS reason FROM flags WHERE long_text
UNION ALL SELECT id, 'bad_uuid' FROM flags WHERE bad_uuid
UNION ALL SELECT id, 'repeated_id' FROM flags WHERE repeated
