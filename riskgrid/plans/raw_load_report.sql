SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(user_id) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS BIGINT) AS repeated_rows FROM users
UNION ALL
SELECT 'sessions', count(*), count(*) - count(session_id), count(DISTINCT session_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions)) FROM sessions
UNION ALL
SELECT 'shop_orders', count(*), count(*) - count(order_id), count(DISTINCT order_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) FROM shop_orders
UNION ALL
SELECT 'order_items', count(*), count(*) - count(order_id), count(DISTINCT order_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) FROM order_items
UNION ALL
SELECT 'payments', count(*), count(*) - count(payment_id), count(DISTINCT payment_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) FROM payments
UNION ALL
SELECT 'shipments', count(*), count(*) - count(shipment_id), count(DISTINCT shipment_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) FROM shipments
UNION ALL
SELECT 'refunds', count(*), count(*) - count(refund_id), count(DISTINCT refund_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM refunds)) FROM refunds
UNION ALL
SELECT 'coupons', count(*), count(*) - count(coupon_id), count(DISTINCT coupon_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coupons)) FROM coupons
UNION ALL
SELECT 'products', count(*), count(*) - count(sku), count(DISTINCT sku),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) FROM products
UNION ALL
SELECT 'experiment_arms', count(*), count(*) - count(user_id), count(DISTINCT user_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM experiment_arms)) FROM experiment_arms
UNION ALL
SELECT 'fraud_outcomes', count(*), count(*) - count(order_id), count(DISTINCT order_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fraud_outcomes)) FROM fraud_outcomes
