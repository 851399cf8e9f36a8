SELECT order_id,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty,
       coalesce(sum(unit_price), 0.0) AS gross_amount_check,
       CAST(count(unit_price) AS BIGINT) AS item_count
FROM order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
