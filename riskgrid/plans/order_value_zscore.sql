-- uses: base_rows, order_top_category
SELECT x.order_id, x.top_category, x.gross_amount,
       CASE WHEN x.top_category IS NULL OR x.gross_amount IS NULL OR s.sd IS NULL OR s.sd = 0 THEN 0.0
            ELSE (x.gross_amount - s.m) / s.sd END AS order_value_zscore
FROM (
  SELECT b.order_id, t.top_category, b.gross_amount
  FROM base_rows AS b LEFT JOIN order_top_category AS t ON t.order_id = b.order_id
) AS x
LEFT JOIN (
  SELECT t.top_category, avg(b.gross_amount) AS m, stddev_samp(b.gross_amount) AS sd
  FROM base_rows AS b JOIN order_top_category AS t ON t.order_id = b.order_id
  WHERE b.gross_amount IS NOT NULL
  GROUP BY t.top_category
) AS s ON s.top_category = x.top_category
