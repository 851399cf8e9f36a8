-- uses: base_rows
SELECT shipping_pincode, CAST(count(*) AS BIGINT) AS pincode_reuse_count
FROM base_rows
WHERE shipping_pincode IS NOT NULL
GROUP BY shipping_pincode
