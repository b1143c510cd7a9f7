-- Each calendar day of the session range with the session on or before it and the next session after it.
WITH s AS (SELECT DISTINCT date AS d FROM sessions),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(d) FROM s), (SELECT max(d) FROM s), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT day,
       (SELECT max(d) FROM s WHERE d <= day) AS session,
       (SELECT min(d) FROM s WHERE d > day) AS next_session,
       day IN (SELECT d FROM s) AS is_session
FROM days
