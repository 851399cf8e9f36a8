-- uses: orders_clean, rto_orders
SELECT user_id, CAST(count(*) AS BIGINT) AS rto_count
FROM orders_clean WHERE user_id IS NOT NULL AND order_id IN (SELECT order_id FROM rto_orders)
GROUP BY user_id
