-- uses: base_rows
SELECT session_id, CAST(count(*) AS BIGINT) AS orders_per_session,
       CAST(CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS INTEGER) AS multi_order_session_flag
FROM base_rows
WHERE session_id IS NOT NULL
GROUP BY session_id
