-- uses: orders_clean, sessions_clean
WITH assigned AS (
  SELECT user_id, experiment, min(assigned_ts) AS from_ts, arg_min(arm, (assigned_ts, arm <> 'control', arm)) AS arm,
         min(assigned_ts) + CASE experiment WHEN 'hold_high_risk' THEN INTERVAL 30 DAY WHEN 'cod_otp' THEN INTERVAL 21 DAY
                                            ELSE INTERVAL 14 DAY END AS to_ts
  FROM experiment_arms WHERE user_id IS NOT NULL AND experiment IN ('hold_high_risk', 'cod_otp', 'coupon_cap')
  GROUP BY user_id, experiment
),
visits AS (
  SELECT a.experiment, a.arm, a.user_id,
         EXISTS (SELECT 1 FROM orders_clean o WHERE o.session_id = s.session_id
                 AND (a.experiment <> 'cod_otp' OR o.payment_method = 'COD')) AS hit
  FROM assigned a JOIN sessions_clean s ON s.user_id = a.user_id AND s.session_ts >= a.from_ts AND s.session_ts < a.to_ts
  WHERE a.experiment <> 'coupon_cap'
),
purchases AS (
  SELECT a.experiment, a.arm, a.user_id, o.coupon_id <> 'NO_COUPON' AS hit, date_trunc('week', o.order_ts) AS week
  FROM assigned a JOIN orders_clean o ON o.user_id = a.user_id AND o.order_ts >= a.from_ts AND o.order_ts < a.to_ts
  WHERE a.experiment = 'coupon_cap'
),
beyond AS (SELECT DISTINCT user_id FROM purchases WHERE hit GROUP BY user_id, week HAVING count(*) > 2),
per_user AS (
  SELECT experiment, arm, user_id, count(*) AS n, count(*) FILTER (hit) AS h FROM (
    SELECT experiment, arm, user_id, hit FROM visits
    UNION ALL SELECT experiment, arm, user_id, hit FROM purchases WHERE user_id NOT IN (SELECT user_id FROM beyond)) AS u
  GROUP BY ALL
),
rates AS (SELECT experiment, arm, sum(h) / sum(n) AS r, sum(n) AS units, count(*) AS u FROM per_user GROUP BY ALL),
errors AS (
  SELECT r.experiment, r.arm, any_value(r.r) AS r, any_value(r.units) AS units,
         sqrt(any_value(r.u) / nullif(any_value(r.u) - 1, 0) * sum((p.h - r.r * p.n) ** 2)) / any_value(r.units) AS s
  FROM rates r JOIN per_user p ON p.experiment = r.experiment AND p.arm = r.arm GROUP BY r.experiment, r.arm
)
SELECT a.experiment, a.arm, CAST(coalesce(e.units, 0) AS BIGINT) AS units, e.r AS rate, e.s AS std_error,
       CASE WHEN a.arm = 'treatment' THEN e.r / nullif(c.r, 0) - 1 END AS relative_change,
       CASE WHEN a.arm = 'treatment' THEN 1.96 * sqrt(e.s ** 2 + (e.r / nullif(c.r, 0) * c.s) ** 2) / nullif(c.r, 0) END AS margin
FROM (SELECT DISTINCT experiment, arm FROM assigned) AS a
LEFT JOIN errors e ON e.experiment = a.experiment AND e.arm = a.arm
LEFT JOIN errors c ON c.experiment = a.experiment AND c.arm = 'control'
