WITH reasons AS (
  SELECT order_id, gross_amount, 'bad_pincode' AS reason FROM shop_orders
  WHERE shipping_pincode IS NOT NULL AND NOT regexp_full_match(trim(shipping_pincode), '[0-9]+(\.[0-9]+)?')
  UNION ALL
  SELECT order_id, gross_amount, 'null_gross' FROM shop_orders WHERE gross_amount IS NULL
  UNION ALL
  SELECT order_id, gross_amount, 'discount_over_gross' FROM shop_orders WHERE discount_amount > gross_amount
)
SELECT reason, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       coalesce(sum(gross_amount), 0.0) AS gross_amount
FROM reasons
GROUP BY reason
