-- uses: fact_orders_enriched
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE risk_band = 'High') AS BIGINT) AS high_risk_orders,
       CAST(count(*) FILTER (WHERE risk_band = 'Medium') AS BIGINT) AS medium_risk_orders,
       avg(risk_score) AS avg_risk_score,
       (SELECT coalesce(sum(refund_amount), 0.0) FROM refunds) AS total_refund_loss
FROM fact_orders_enriched
