-- The two highest z-scores of each session flagged as short candidates (equal to 9 decimals counts as a tie).
-- uses: mean_reversion
SELECT ticker, session, z,
       z IS NOT NULL AND row_number() OVER (PARTITION BY session ORDER BY round(z, 9) DESC NULLS LAST, ticker) <= 2 AS shorts
FROM mean_reversion
