-- uses: order_refund_totals, orders_clean
SELECT o.user_id, CAST(date_trunc('week', o.order_ts) AS DATE) AS week_start,
       CAST(count(DISTINCT r.order_id) AS BIGINT) AS refunds_count, sum(r.refund_amount) AS refund_amount
FROM order_refund_totals AS r JOIN orders_clean AS o ON o.order_id = r.order_id
WHERE o.user_id IS NOT NULL
GROUP BY 1, 2
