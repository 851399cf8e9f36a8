-- uses: fact_orders_enriched
WITH judged AS (
  SELECT DISTINCT f.order_id, CAST(date_trunc('month', f.order_ts) AS DATE) AS month_start, coalesce(f.gross_amount, 0.0) AS gross,
         coalesce(f.risk_band IN ('Medium', 'High'), false) AS queued, o.order_id IS NOT NULL AS known, coalesce(o.is_fraud = 1, false) AS fraud
  FROM fact_orders_enriched f LEFT JOIN fraud_outcomes o ON o.order_id = f.order_id
  WHERE f.order_ts IS NOT NULL
)
SELECT month_start, count(*) AS orders, count(*) FILTER (queued) AS queued, count(*) FILTER (queued AND known) AS reviewed,
       count(*) FILTER (queued AND fraud) AS confirmed,
       count(*) FILTER (queued AND fraud) / nullif(count(*) FILTER (queued AND known), 0) AS investigation_precision,
       coalesce(sum(gross) FILTER (queued AND fraud), 0.0) AS loss_prevented,
       coalesce(sum(gross) FILTER (fraud AND NOT queued), 0.0) AS loss_missed
FROM judged GROUP BY month_start
