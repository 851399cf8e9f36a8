-- uses: base_rows, order_item_stats
SELECT CAST(quantile_cont(b.gross_amount, 0.9) AS DOUBLE) AS gross_p90,
       CAST(quantile_cont(CAST(i.total_qty AS DOUBLE), 0.95) AS DOUBLE) AS qty_p95
FROM base_rows AS b LEFT JOIN order_item_stats AS i ON i.order_id = b.order_id
