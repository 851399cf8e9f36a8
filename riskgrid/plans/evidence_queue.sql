-- uses: fact_orders_enriched
SELECT order_id, risk_score, risk_band,
       replace(top_risk_reasons, 'New User + COD', 'New User + COD Risk') AS risk_reason_1,
       risk_band AS risk_reason_2,
       CASE WHEN payment_fail_count > 0 THEN CAST(payment_fail_count AS VARCHAR) || ' fails' ELSE '' END AS risk_reason_3,
       CASE WHEN risk_score >= 75 THEN 'HOLD - Manual Review' WHEN risk_score >= 60 THEN 'CALL VERIFICATION'
            WHEN risk_score >= 40 THEN 'ENHANCED MONITORING' ELSE 'STANDARD PROCESS' END AS recommended_action,
       'discount=' || CASE WHEN isinf(coupon_discount_pct) THEN CAST(coupon_discount_pct AS VARCHAR)
                           ELSE printf('%.1f', CAST(round(CAST(coupon_discount_pct AS DECIMAL(38, 10)), 1) AS DOUBLE)) END
         || '%, fails=' || CAST(payment_fail_count AS VARCHAR) || ', tier=' || shipping_city_tier AS evidence_fields
FROM fact_orders_enriched
WHERE risk_band = 'High'
ORDER BY risk_score DESC
