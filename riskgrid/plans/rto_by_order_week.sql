-- uses: orders_clean, rto_orders
SELECT o.user_id, CAST(date_trunc('week', o.order_ts) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS rto_count
FROM orders_clean AS o JOIN rto_orders AS r ON r.order_id = o.order_id
WHERE o.user_id IS NOT NULL AND o.order_ts IS NOT NULL
GROUP BY 1, 2
