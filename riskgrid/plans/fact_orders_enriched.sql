-- uses: base_rows, order_item_stats, order_top_category, user_coupon_count, order_payment_failures
-- uses: device_type_session_counts, pincode_order_counts, session_order_counts, outlier_thresholds
WITH joined AS (
  SELECT b.*, i.total_qty, i.gross_amount_check, i.item_count, t.top_category,
         CASE WHEN b.gross_amount IS NULL THEN 0.0
              WHEN b.gross_amount = 0 AND b.discount_amount > 0 THEN CAST('Infinity' AS DOUBLE)
              WHEN b.gross_amount = 0 AND b.discount_amount < 0 THEN CAST('-Infinity' AS DOUBLE)
              WHEN b.gross_amount = 0 THEN 0.0
              ELSE b.discount_amount / b.gross_amount * 100 END AS coupon_discount_pct,
         CASE WHEN regexp_full_match(trim(b.shipping_pincode), '[0-9]+([.][0-9]+)?')
              THEN substr(CAST(CAST(split_part(trim(b.shipping_pincode), '.', 1) AS HUGEINT) AS VARCHAR), 1, 2)
         END AS pin_prefix,
         c.coupon_count, coalesce(c.multi_coupon_user_flag, 0) AS multi_coupon_user_flag,
         CAST(coalesce(pf.payment_fail_count, 0) AS BIGINT) AS payment_fail_count,
         d.device_reuse_count, pc.pincode_reuse_count, s.orders_per_session,
         coalesce(s.multi_order_session_flag, 0) AS multi_order_session_flag
  FROM base_rows AS b
  LEFT JOIN order_item_stats AS i ON i.order_id = b.order_id
  LEFT JOIN order_top_category AS t ON t.order_id = b.order_id
  LEFT JOIN user_coupon_count AS c ON c.user_id = b.user_id
  LEFT JOIN order_payment_failures AS pf ON pf.order_id = b.order_id
  LEFT JOIN device_type_session_counts AS d ON d.device_type = b.device_type
  LEFT JOIN pincode_order_counts AS pc ON pc.shipping_pincode = b.shipping_pincode
  LEFT JOIN session_order_counts AS s ON s.session_id = b.session_id
),
cat_stats AS (
  SELECT top_category, avg(gross_amount) AS m, stddev_samp(gross_amount) AS sd
  FROM joined WHERE top_category IS NOT NULL AND gross_amount IS NOT NULL GROUP BY top_category
),
flags AS (
  SELECT j.*,
         CASE WHEN j.pin_prefix IS NULL THEN 'Unknown'
              WHEN j.pin_prefix IN ('11', '40', '56', '60', '70') THEN 'Tier 1'
              WHEN j.pin_prefix IN ('12', '13', '14', '20', '30', '50', '80') THEN 'Tier 2'
              ELSE 'Tier 3' END AS shipping_city_tier,
         CAST(CASE WHEN j.coupon_discount_pct > 30 THEN 1 ELSE 0 END AS INTEGER) AS high_discount_flag,
         CAST(CASE WHEN j.payment_fail_count > 0 THEN 1 ELSE 0 END AS INTEGER) AS payment_fail_before_success,
         CASE WHEN j.top_category IS NULL OR j.gross_amount IS NULL OR cs.sd IS NULL OR cs.sd = 0 THEN 0.0
              ELSE (j.gross_amount - cs.m) / cs.sd END AS order_value_zscore,
         CAST(CASE WHEN j.gross_amount > (SELECT gross_p90 FROM outlier_thresholds) THEN 1 ELSE 0 END AS INTEGER)
           AS high_value_flag,
         CAST(CASE WHEN j.total_qty > (SELECT qty_p95 FROM outlier_thresholds) THEN 1 ELSE 0 END AS INTEGER)
           AS qty_outlier_flag,
         CAST(CASE WHEN j.user_type = 'new' THEN 1 ELSE 0 END AS INTEGER) AS new_user_flag,
         CAST(CASE WHEN j.payment_method = 'COD' THEN 1 ELSE 0 END AS INTEGER) AS cod_flag,
         CAST(hour(j.order_ts) AS INTEGER) AS order_hour,
         CAST(CASE WHEN hour(j.order_ts) >= 23 OR hour(j.order_ts) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS late_night_flag,
         CAST(date_trunc('week', j.order_ts) AS DATE) AS week_start
  FROM joined AS j LEFT JOIN cat_stats AS cs ON cs.top_category = j.top_category
),
scored AS (
  SELECT f.*,
         CAST(least(100, 10 * high_discount_flag + 10 * multi_coupon_user_flag + 15 * payment_fail_before_success
                    + 10 * qty_outlier_flag + 5 * new_user_flag + 10 * cod_flag + 5 * late_night_flag
                    + 10 * high_value_flag + 10 * multi_order_session_flag
                    + least(20, 5 * payment_fail_count)) AS INTEGER) AS risk_score,
         list_filter([
           CASE WHEN payment_fail_before_success = 1 THEN 'Multiple Payment Failures' END,
           CASE WHEN high_discount_flag = 1 THEN 'High Discount Usage' END,
           CASE WHEN multi_coupon_user_flag = 1 THEN 'Repeat Coupon User' END,
           CASE WHEN qty_outlier_flag = 1 THEN 'Unusual Quantity' END,
           CASE WHEN new_user_flag = 1 AND cod_flag = 1 THEN 'New User + COD' END,
           CASE WHEN late_night_flag = 1 THEN 'Late Night Order' END,
           CASE WHEN high_value_flag = 1 THEN 'High Value Order' END,
           CASE WHEN multi_order_session_flag = 1 THEN 'Multiple Orders Same Session' END
         ], lambda x: x IS NOT NULL) AS active
  FROM flags AS f
)
SELECT order_id, user_id, session_id, order_ts, coupon_id, discount_amount, gross_amount, net_amount, payment_method,
       shipping_pincode, order_status, app_platform, ingested_ts, signup_ts, user_type, device_type, channel,
       ip_address, user_agent, total_qty, gross_amount_check, item_count, top_category, discount_pct,
       coupon_discount_pct, shipping_city_tier, high_discount_flag, coupon_count,
       CAST(multi_coupon_user_flag AS INTEGER) AS multi_coupon_user_flag, payment_fail_count,
       payment_fail_before_success, device_reuse_count, pincode_reuse_count, order_value_zscore, high_value_flag,
       qty_outlier_flag, new_user_flag, cod_flag, order_hour, late_night_flag, orders_per_session,
       CAST(multi_order_session_flag AS INTEGER) AS multi_order_session_flag, risk_score,
       CASE WHEN risk_score > 0 AND risk_score <= 30 THEN 'Low'
            WHEN risk_score > 30 AND risk_score <= 60 THEN 'Medium'
            WHEN risk_score > 60 AND risk_score <= 100 THEN 'High' END AS risk_band,
       CASE WHEN len(active) = 0 THEN 'Low Risk' ELSE array_to_string(active[1:3], ' | ') END AS top_risk_reasons,
       week_start
FROM scored
