-- uses: orders_clean
SELECT order_id, CAST(hour(order_ts) AS INTEGER) AS order_hour,
       CAST(CASE WHEN hour(order_ts) >= 23 OR hour(order_ts) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS late_night_flag,
       CAST(date_trunc('week', order_ts) AS DATE) AS week_start
FROM orders_clean
