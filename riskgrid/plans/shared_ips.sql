-- uses: sessions_clean
SELECT ip_address, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users, CAST(count(*) AS BIGINT) AS n_sessions
FROM sessions_clean
WHERE ip_address IS NOT NULL
GROUP BY ip_address
HAVING count(DISTINCT user_id) > 1
