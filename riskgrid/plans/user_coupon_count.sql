-- uses: orders_clean
SELECT user_id, CAST(count(DISTINCT coupon_id) AS BIGINT) AS coupon_count,
       CAST(CASE WHEN count(DISTINCT coupon_id) > 3 THEN 1 ELSE 0 END AS INTEGER) AS multi_coupon_user_flag
FROM orders_clean
WHERE user_id IS NOT NULL
GROUP BY user_id
