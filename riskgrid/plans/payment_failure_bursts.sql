-- uses: orders_clean, sessions_clean
WITH failures AS (
  SELECT DISTINCT s.device_id, p.attempt_ts, p.payment_id, p.order_id, o.user_id
  FROM payments p JOIN orders_clean o ON o.order_id = p.order_id JOIN sessions_clean s ON s.session_id = o.session_id
  WHERE p.status = 'failed' AND p.attempt_ts IS NOT NULL AND s.device_id IS NOT NULL
),
starts AS (
  SELECT *, coalesce(attempt_ts - lag(attempt_ts) OVER (PARTITION BY device_id ORDER BY attempt_ts) > INTERVAL 10 MINUTE, true) AS begins
  FROM failures
),
runs AS (SELECT *, sum(begins::INT) OVER (PARTITION BY device_id ORDER BY attempt_ts) AS run FROM starts)
SELECT device_id, min(attempt_ts) AS burst_start, max(attempt_ts) AS burst_end, count(*) AS failures,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS accounts
FROM runs GROUP BY device_id, run HAVING count(*) >= 3
