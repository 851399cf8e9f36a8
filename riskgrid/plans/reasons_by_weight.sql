-- uses: fact_orders_enriched
SELECT order_id, CASE WHEN len(active) = 0 THEN 'Low Risk' ELSE array_to_string(active[1:3], ' | ') END AS reasons
FROM (
  SELECT order_id, list_filter([
    CASE WHEN payment_fail_before_success = 1 THEN 'Multiple Payment Failures' END,
    CASE WHEN high_discount_flag = 1 THEN 'High Discount Usage' END,
    CASE WHEN multi_coupon_user_flag = 1 THEN 'Repeat Coupon User' END,
    CASE WHEN qty_outlier_flag = 1 THEN 'Unusual Quantity' END,
    CASE WHEN high_value_flag = 1 THEN 'High Value Order' END,
    CASE WHEN cod_flag = 1 THEN 'COD Payment' END,
    CASE WHEN multi_order_session_flag = 1 THEN 'Multi-order Session' END,
    CASE WHEN late_night_flag = 1 THEN 'Late Night Order' END,
    CASE WHEN new_user_flag = 1 THEN 'New User Account' END
  ], lambda x: x IS NOT NULL) AS active
  FROM fact_orders_enriched
) AS a
