-- uses: fact_orders_enriched
SELECT order_id, risk_score, risk_band, top_risk_reasons,
       CASE WHEN risk_score >= 75 THEN 'HOLD - Manual Review' WHEN risk_score >= 60 THEN 'CALL VERIFICATION'
            WHEN risk_score >= 40 THEN 'ENHANCED MONITORING' ELSE 'STANDARD PROCESS' END AS recommended_action,
       user_id, gross_amount, net_amount, payment_method, shipping_pincode, device_type, channel, top_category
FROM fact_orders_enriched
WHERE risk_band IN ('Medium', 'High')
ORDER BY risk_score DESC
