-- uses: orders_clean
SELECT order_id, shipping_pincode,
       CASE WHEN prefix IS NULL THEN 'Unknown'
            WHEN prefix IN ('11', '40', '56', '60', '70') THEN 'Tier 1'
            WHEN prefix IN ('12', '13', '14', '20', '30', '50', '80') THEN 'Tier 2'
            ELSE 'Tier 3' END AS shipping_city_tier
FROM (
  SELECT order_id, shipping_pincode,
         CASE WHEN regexp_full_match(trim(shipping_pincode), '[0-9]+([.][0-9]+)?')
              THEN substr(CAST(CAST(split_part(trim(shipping_pincode), '.', 1) AS HUGEINT) AS VARCHAR), 1, 2)
         END AS prefix
  FROM orders_clean
) AS p
