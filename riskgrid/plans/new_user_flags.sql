-- uses: orders_clean, users_clean
SELECT order_id, CAST(CASE WHEN user_type = 'new' THEN 1 ELSE 0 END AS INTEGER) AS new_user_flag, days_since_signup,
       CAST(CASE WHEN days_since_signup <= 7 THEN 1 ELSE 0 END AS INTEGER) AS new_by_age_flag
FROM (
  SELECT o.order_id, u.user_type,
         CAST(floor((epoch_us(o.order_ts) - epoch_us(u.signup_ts)) / 86400000000.0) AS BIGINT) AS days_since_signup
  FROM orders_clean AS o LEFT JOIN users_clean AS u ON u.user_id = o.user_id
) AS a
