-- uses: orders_clean, sessions_clean
WITH earlier AS (
  SELECT o.order_id, o.order_ts AS t, e.order_id AS before_id
  FROM orders_clean o JOIN orders_clean e ON e.user_id = o.user_id AND e.order_ts < o.order_ts
)
SELECT o.order_id,
  (SELECT count(*) FROM earlier e WHERE e.order_id = o.order_id) AS orders_before,
  (SELECT count(DISTINCT p.payment_id) FROM earlier e JOIN payments p ON p.order_id = e.before_id
   WHERE e.order_id = o.order_id AND p.status = 'failed' AND p.attempt_ts < e.t) AS failed_payments_before,
  (SELECT count(DISTINCT e.before_id) FROM earlier e JOIN shipments s ON s.order_id = e.before_id
   WHERE e.order_id = o.order_id AND s.status = 'RTO' AND s.status_ts < e.t) AS rto_before,
  (SELECT coalesce(sum(r.refund_amount), 0.0) FROM earlier e JOIN refunds r ON r.order_id = e.before_id
   WHERE e.order_id = o.order_id AND r.refund_ts < e.t) AS refund_amount_before,
  (SELECT count(DISTINCT c.coupon_id) FROM orders_clean c
   WHERE c.order_id = o.order_id OR c.user_id = o.user_id AND c.order_ts < o.order_ts) AS coupon_count,
  (SELECT count(DISTINCT d.user_id) FROM sessions_clean s JOIN sessions_clean d ON d.device_id = s.device_id
   WHERE s.session_id = o.session_id AND d.session_ts <= o.order_ts) AS device_accounts
FROM orders_clean o
