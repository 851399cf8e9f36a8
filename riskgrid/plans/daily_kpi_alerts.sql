-- uses: investigation_queue, orders_clean, shipping_city_tier, order_refund_totals, order_payment_failures, rto_orders
WITH facts AS (
  SELECT CAST(o.order_ts AS DATE) AS day, t.shipping_city_tier AS tier, o.payment_method = 'COD' AS cod,
         o.coupon_id <> 'NO_COUPON' AS coupon,
         o.order_id IN (SELECT order_id FROM order_refund_totals) AS refunded,
         o.order_id IN (SELECT order_id FROM rto_orders) AS rto,
         o.order_id IN (SELECT order_id FROM order_payment_failures) AS failed,
         o.order_id IN (SELECT order_id FROM investigation_queue) AS queued
  FROM orders_clean o JOIN shipping_city_tier t ON t.order_id = o.order_id
  WHERE o.order_ts IS NOT NULL
),
grouped AS (SELECT * FROM facts UNION ALL SELECT * REPLACE ('All' AS tier) FROM facts),
rates AS (
  SELECT day, tier AS city_tier, avg(refunded::INT) AS refund_rate, avg(rto::INT) FILTER (cod) AS cod_rto_rate,
         avg(coupon::INT) AS coupon_use_rate, avg(failed::INT) AS payment_failure_rate, avg(queued::INT) AS suspicious_order_rate
  FROM grouped GROUP BY ALL
),
kpis AS (SELECT day, city_tier, kpi, value FROM (UNPIVOT rates ON COLUMNS(* EXCLUDE (day, city_tier)) INTO NAME kpi VALUE value) AS u),
based AS (
  SELECT k.day, k.city_tier, k.kpi, any_value(k.value) AS value,
         CASE WHEN count(b.value) >= 7 THEN avg(b.value) END AS m, CASE WHEN count(b.value) >= 7 THEN stddev_samp(b.value) END AS sd
  FROM kpis k LEFT JOIN kpis b ON b.city_tier = k.city_tier AND b.kpi = k.kpi AND b.day BETWEEN k.day - 28 AND k.day - 1
  GROUP BY k.day, k.city_tier, k.kpi
)
SELECT day, city_tier, kpi, value, m AS baseline_mean, sd AS baseline_sd,
       CASE WHEN abs(value - m) > 3 * sd AND abs(value - m) > 1e-9 THEN 1 ELSE 0 END AS alert
FROM based
