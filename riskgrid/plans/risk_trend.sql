-- uses: fact_orders_enriched
SELECT CAST(order_ts AS DATE) AS period_start, CAST(count(*) AS BIGINT) AS orders, avg(risk_score) AS avg_risk_score,
       count(*) FILTER (WHERE risk_band = 'High') / count(*) AS high_share
FROM fact_orders_enriched
WHERE order_ts IS NOT NULL
GROUP BY 1
