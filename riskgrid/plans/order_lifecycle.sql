-- uses: orders_clean
WITH last AS (
  SELECT order_id, status, status_ts FROM shipments WHERE status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_ts DESC, shipment_id DESC) = 1
),
facts AS (
  SELECT o.*, (SELECT min(attempt_ts) FROM payments p WHERE p.order_id = o.order_id AND p.status = 'success') AS paid_ts,
         (SELECT min(status_ts) FROM shipments s WHERE s.order_id = o.order_id AND s.status = 'RTO') AS returned_ts,
         (SELECT min(refund_ts) FROM refunds r WHERE r.order_id = o.order_id) AS first_refund_ts,
         coalesce((SELECT sum(refund_amount) FROM refunds r WHERE r.order_id = o.order_id), 0.0) AS refund_amount
  FROM orders_clean o
)
SELECT f.order_id, f.order_ts, f.paid_ts, l.status AS last_status, l.status_ts AS last_status_ts, f.returned_ts,
       f.first_refund_ts, f.refund_amount,
       f.refund_amount + CASE WHEN f.payment_method = 'COD' AND f.returned_ts IS NOT NULL THEN coalesce(f.net_amount, 0.0)
                              ELSE 0.0 END AS loss
FROM facts f LEFT JOIN last l ON l.order_id = f.order_id
