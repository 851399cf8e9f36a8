-- uses: sessions_clean
SELECT device_id, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users, CAST(count(*) AS BIGINT) AS n_sessions
FROM sessions_clean
WHERE device_id IS NOT NULL
GROUP BY device_id
HAVING count(DISTINCT user_id) > 1
