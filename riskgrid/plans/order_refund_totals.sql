SELECT order_id, coalesce(sum(refund_amount), 0.0) AS refund_amount, CAST(count(*) AS BIGINT) AS n_refunds
FROM refunds WHERE order_id IS NOT NULL GROUP BY order_id
