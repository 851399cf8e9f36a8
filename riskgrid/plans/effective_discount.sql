-- uses: orders_clean
SELECT order_id, pct AS coupon_discount_pct, CAST(CASE WHEN pct > 30 THEN 1 ELSE 0 END AS INTEGER) AS high_discount_flag
FROM (
  SELECT order_id,
         CASE WHEN gross_amount IS NULL THEN 0.0
              WHEN gross_amount = 0 AND discount_amount > 0 THEN CAST('Infinity' AS DOUBLE)
              WHEN gross_amount = 0 AND discount_amount < 0 THEN CAST('-Infinity' AS DOUBLE)
              WHEN gross_amount = 0 THEN 0.0
              ELSE discount_amount / gross_amount * 100 END AS pct
  FROM orders_clean
) AS d
