-- Fourteen-session RSI from plain sums of the 13 changes.
-- uses: grid
WITH c AS (
  SELECT ticker, session, close - lag(close) OVER (PARTITION BY ticker ORDER BY session) AS ch FROM grid
),
s AS (
  SELECT ticker, session,
         sum(CASE WHEN ch > 0 THEN ch ELSE 0 END) OVER w AS u,
         sum(CASE WHEN ch < 0 THEN -ch ELSE 0 END) OVER w AS d,
         count(ch) OVER w AS n
  FROM c
  WINDOW w AS (PARTITION BY ticker ORDER BY session ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT ticker, session, CASE WHEN n > 0 AND u + d > 0 THEN 100 * u / (u + d) END AS rsi FROM s
