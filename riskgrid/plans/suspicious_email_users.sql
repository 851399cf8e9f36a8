-- uses: users_clean
SELECT user_id,
       CAST(CASE WHEN email IS NOT NULL AND position('@' IN email) > 0
                  AND list_has_any(string_split(lower(trim(split_part(email, '@', -1))), '.'),
                                   ['tempmail', '10minutemail', 'guerrillamail'])
            THEN 1 ELSE 0 END AS INTEGER) AS suspicious_email_flag
FROM users_clean
