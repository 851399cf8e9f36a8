-- uses: fact_orders_enriched, user_refund_totals, user_rto_counts
SELECT w.user_id, w.week_start, w.orders_count, w.net_revenue, w.coupon_orders_count, w.avg_discount_pct,
       w.cod_orders_count, w.payment_failures_count, w.risk_score_avg,
       CAST(coalesce(r.refunds_count, 0) AS BIGINT) AS refunds_count, coalesce(r.refund_amount, 0.0) AS refund_amount,
       CAST(coalesce(t.rto_count, 0) AS BIGINT) AS rto_count
FROM (
  SELECT user_id, week_start, CAST(count(*) AS BIGINT) AS orders_count,
         coalesce(sum(net_amount), 0.0) AS net_revenue,
         CAST(sum(CASE WHEN coupon_id <> 'NO_COUPON' THEN 1 ELSE 0 END) AS BIGINT) AS coupon_orders_count,
         avg(coupon_discount_pct) AS avg_discount_pct, CAST(sum(cod_flag) AS BIGINT) AS cod_orders_count,
         CAST(sum(payment_fail_count) AS BIGINT) AS payment_failures_count, avg(risk_score) AS risk_score_avg
  FROM fact_orders_enriched WHERE user_id IS NOT NULL AND week_start IS NOT NULL
  GROUP BY user_id, week_start
) AS w
LEFT JOIN user_refund_totals AS r ON r.user_id = w.user_id
LEFT JOIN user_rto_counts AS t ON t.user_id = w.user_id
