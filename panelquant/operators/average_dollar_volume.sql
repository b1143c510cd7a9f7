-- Five-session dollar volume over 5, missing products counting zero.
-- uses: grid
SELECT ticker, session,
       coalesce(sum(coalesce(close * volume, 0)) OVER (PARTITION BY ticker ORDER BY session
                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) / 5.0 AS adv_5
FROM grid
