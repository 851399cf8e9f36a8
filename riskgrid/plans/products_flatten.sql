SELECT sku, category, details.brand AS brand, details.price_band AS price_band,
       CAST(details.weight_g AS BIGINT) AS weight_g, CAST(len(tags) AS INTEGER) AS n_tags
FROM products
