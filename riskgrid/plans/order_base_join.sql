-- uses: base_rows
SELECT order_id, user_id, session_id, coupon_id, signup_ts, user_type, device_type, channel, ip_address,
       user_agent, discount_pct
FROM base_rows
