SELECT order_id, user_id, session_id, order_ts,
       coalesce(coupon_id, 'NO_COUPON') AS coupon_id,
       coalesce(discount_amount, 0.0) AS discount_amount,
       gross_amount, net_amount, payment_method, shipping_pincode, order_status, app_platform, ingested_ts
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_ts NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST, order_ts NULLS FIRST,
             coupon_id NULLS FIRST, discount_amount NULLS FIRST, gross_amount NULLS FIRST, net_amount NULLS FIRST,
             payment_method NULLS FIRST, shipping_pincode NULLS FIRST, order_status NULLS FIRST,
             app_platform NULLS FIRST) AS rn
  FROM shop_orders
  WHERE order_id IS NOT NULL
) AS ranked
WHERE rn = 1
