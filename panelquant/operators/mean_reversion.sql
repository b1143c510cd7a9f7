-- Z-score of the ten-session return among the last 120 returns.
-- uses: returns
WITH s AS (
  SELECT ticker, session, return_w10,
         avg(return_w10) OVER w AS m, stddev_samp(return_w10) OVER w AS sd, count(return_w10) OVER w AS n
  FROM returns
  WINDOW w AS (PARTITION BY ticker ORDER BY session ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)
)
SELECT ticker, session, return_w10,
       CASE WHEN return_w10 IS NOT NULL AND n >= 2 AND sd <> 0 THEN (return_w10 - m) / sd END AS z
FROM s
