-- Fourteen-session mean -/+ 1.8 population standard deviations.
-- uses: grid
WITH s AS (
  SELECT ticker, session, avg(close) OVER w AS m, stddev_pop(close) OVER w AS sd
  FROM grid
  WINDOW w AS (PARTITION BY ticker ORDER BY session ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT ticker, session, m - 1.8 * sd AS lower, m AS middle, m + 1.8 * sd AS upper FROM s
