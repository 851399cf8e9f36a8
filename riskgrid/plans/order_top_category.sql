SELECT order_id, coalesce(max(CASE WHEN rk = 1 THEN category END), 'Unknown') AS top_category
FROM (
  SELECT order_id, category,
         row_number() OVER (PARTITION BY order_id ORDER BY (category IS NULL), n DESC, category) AS rk
  FROM (
    SELECT i.order_id, p.category, count(*) AS n
    FROM order_items AS i LEFT JOIN products AS p ON p.sku = i.sku
    WHERE i.order_id IS NOT NULL
    GROUP BY i.order_id, p.category
  ) AS per_category
) AS ranked
GROUP BY order_id
