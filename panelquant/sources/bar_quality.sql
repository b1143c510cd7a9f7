-- Feed validation per ticker.
-- uses: current_bars
WITH k AS (
  SELECT ticker, date, count(*) AS n, count(DISTINCT bar_id) AS nb FROM daily_bars GROUP BY ticker, date
),
s AS (SELECT DISTINCT date FROM sessions),
t AS (
  SELECT k.ticker, sum(n) AS messages, sum(nb) AS distinct_messages, count(*) AS keys,
         min(k.date) AS first_date, max(k.date) AS last_date,
         count(*) FILTER (WHERE nb > 1) AS multi_message_keys,
         count(*) FILTER (WHERE c.close IS NULL) AS missing_close,
         count(*) FILTER (WHERE k.date NOT IN (SELECT date FROM s)) AS off_calendar,
         count(*) FILTER (WHERE k.date IN (SELECT date FROM s)) AS on_cal
  FROM k JOIN current_bars c ON c.ticker = k.ticker AND c.date = k.date
  GROUP BY k.ticker
)
SELECT ticker, messages, distinct_messages, keys, first_date, last_date,
       (SELECT count(*) FROM s WHERE s.date BETWEEN t.first_date AND t.last_date) - on_cal AS missing_sessions,
       multi_message_keys, missing_close, off_calendar
FROM t
