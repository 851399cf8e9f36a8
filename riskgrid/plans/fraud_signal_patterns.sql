-- uses: fact_orders_enriched
WITH flags AS (
  SELECT DISTINCT order_id, high_discount_flag, multi_coupon_user_flag, payment_fail_before_success, qty_outlier_flag,
         new_user_flag, cod_flag, late_night_flag, high_value_flag, multi_order_session_flag
  FROM fact_orders_enriched
),
long AS (
  SELECT order_id, signal FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (order_id)) INTO NAME signal VALUE is_set) AS u
  WHERE is_set = 1
),
names AS (
  SELECT unnest(['high_discount_flag', 'multi_coupon_user_flag', 'payment_fail_before_success', 'qty_outlier_flag',
                 'new_user_flag', 'cod_flag', 'late_night_flag', 'high_value_flag', 'multi_order_session_flag']) AS signal
),
patterns AS (
  SELECT [signal] AS parts FROM names
  UNION ALL SELECT [a.signal, b.signal] FROM names a, names b WHERE a.signal < b.signal
  UNION ALL SELECT [a.signal, b.signal, c.signal] FROM names a, names b, names c WHERE a.signal < b.signal AND b.signal < c.signal
),
sets AS (SELECT order_id, list(signal) AS signals FROM long GROUP BY order_id),
labelled AS (
  SELECT s.signals, f.order_id IS NOT NULL AS reviewed, coalesce(f.is_fraud = 1, false) AS fraud
  FROM flags o LEFT JOIN sets s ON s.order_id = o.order_id LEFT JOIN fraud_outcomes f ON f.order_id = o.order_id
),
overall AS (SELECT count(*) FILTER (fraud) / nullif(count(*) FILTER (reviewed), 0) AS rate FROM labelled),
counted AS (
  SELECT p.parts, count(l.signals) AS orders, count(*) FILTER (l.reviewed) AS reviewed, count(*) FILTER (l.fraud) AS frauds
  FROM patterns p LEFT JOIN labelled l ON list_has_all(l.signals, p.parts)
  GROUP BY p.parts
)
SELECT array_to_string(parts, ' + ') AS pattern, CAST(len(parts) AS INT) AS signals, orders, reviewed, frauds,
       frauds / nullif(reviewed, 0) AS fraud_rate, frauds / nullif(reviewed, 0) / nullif((SELECT rate FROM overall), 0) AS lift
FROM counted
