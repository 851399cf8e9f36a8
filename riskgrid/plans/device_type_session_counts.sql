-- uses: sessions_clean
SELECT device_type, CAST(count(*) AS BIGINT) AS device_reuse_count
FROM sessions_clean
WHERE device_type IS NOT NULL
GROUP BY device_type
