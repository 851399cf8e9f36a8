SELECT session_id, user_id, device_id, device_type, channel, session_ts, ip_address, user_agent, ingested_ts
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY session_id
    ORDER BY ingested_ts NULLS FIRST, user_id NULLS FIRST, device_id NULLS FIRST, device_type NULLS FIRST,
             channel NULLS FIRST, session_ts NULLS FIRST, ip_address NULLS FIRST, user_agent NULLS FIRST) AS rn
  FROM sessions
  WHERE session_id IS NOT NULL
) AS ranked
WHERE rn = 1
