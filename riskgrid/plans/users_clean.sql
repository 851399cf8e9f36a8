SELECT user_id, signup_ts, lower(email) AS email, user_type, home_city_class, ingested_ts
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY ingested_ts NULLS FIRST, signup_ts NULLS FIRST, email NULLS FIRST, user_type NULLS FIRST,
             home_city_class NULLS FIRST) AS rn
  FROM users
  WHERE user_id IS NOT NULL
) AS ranked
WHERE rn = 1
