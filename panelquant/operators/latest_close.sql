-- Latest bar date on or before 2024-12-31 per ticker and that date's current close.
-- uses: current_bars
SELECT ticker, date AS close_date, close
FROM current_bars
WHERE date <= DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
