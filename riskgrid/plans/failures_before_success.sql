SELECT f.order_id, f.first_success_ts,
       CAST((SELECT count(DISTINCT p.payment_id) FROM payments AS p
             WHERE p.order_id = f.order_id AND p.status = 'failed' AND p.attempt_ts IS NOT NULL
               AND p.attempt_ts < f.first_success_ts) AS BIGINT) AS failures_before_success
FROM (
  SELECT order_id, min(CASE WHEN status = 'success' THEN attempt_ts END) AS first_success_ts
  FROM payments WHERE order_id IS NOT NULL GROUP BY order_id
) AS f
