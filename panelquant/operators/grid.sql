-- The session grid with a per-ticker session number, for the indicator checks.
-- uses: session_grid
SELECT ticker, session, close, volume,
       row_number() OVER (PARTITION BY ticker ORDER BY session) AS i
FROM session_grid
