-- uses: fact_orders_enriched
SELECT order_id, payment_fail_count, risk_score, risk_band, top_risk_reasons FROM fact_orders_enriched
