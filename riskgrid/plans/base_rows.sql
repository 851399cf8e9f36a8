-- uses: orders_clean, users_clean, sessions_clean
SELECT o.*, u.signup_ts, u.user_type, s.device_type, s.channel, s.ip_address, s.user_agent,
       coalesce(c.discount_pct, 0.0) AS discount_pct
FROM orders_clean AS o
LEFT JOIN users_clean AS u ON u.user_id = o.user_id
LEFT JOIN sessions_clean AS s ON s.session_id = o.session_id
LEFT JOIN coupons AS c ON c.coupon_id = o.coupon_id
