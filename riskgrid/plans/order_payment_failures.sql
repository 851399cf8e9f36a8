SELECT order_id, CAST(count(*) AS BIGINT) AS payment_fail_count
FROM payments
WHERE status = 'failed' AND order_id IS NOT NULL
GROUP BY order_id
