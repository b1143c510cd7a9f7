-- Close and volume of the current bars between the default start and end dates.
-- uses: current_bars
SELECT ticker, date, close, volume
FROM current_bars
WHERE date BETWEEN DATE '2019-01-02' AND DATE '2024-12-31'
