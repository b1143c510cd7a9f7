-- Daily and ten-session returns on the grid.
-- uses: grid
WITH l AS (
  SELECT ticker, session, close,
         lag(close, 1) OVER (PARTITION BY ticker ORDER BY session) AS p1,
         lag(close, 9) OVER (PARTITION BY ticker ORDER BY session) AS p9
  FROM grid
)
SELECT ticker, session,
       CASE WHEN p1 <> 0 THEN (close - p1) / p1 END AS return_w2,
       CASE WHEN p9 <> 0 THEN (close - p9) / p9 END AS return_w10
FROM l
