-- Unit price of every order line to 6 places (exact rational rounding), NULL for zero or missing quantity.
WITH l AS (SELECT id, quantity, payment_amount,
                  CAST(round(payment_amount * 100) AS HUGEINT) * sign(quantity) AS cents,
                  CAST(abs(quantity) AS HUGEINT) AS aq
           FROM user_order_log)
SELECT id, quantity, payment_amount,
       CASE WHEN quantity IS NULL OR quantity = 0 OR payment_amount IS NULL THEN NULL
            ELSE CAST(CAST(CASE WHEN cents >= 0 THEN (2 * cents * 10000 + aq) // (2 * aq)
                                ELSE -((-2 * cents * 10000 + aq) // (2 * aq)) END AS DECIMAL(30, 0))
                      * 0.000001 AS DECIMAL(20, 6)) END AS unit_price
FROM l
