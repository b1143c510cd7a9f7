-- Five-year low and high daily P/E as of 2024-12-31, per ticker with a bar in the window.
-- uses: daily_pe
WITH w AS (SELECT CAST(DATE '2024-12-31' - INTERVAL 60 MONTH AS DATE) AS lo, DATE '2024-12-31' AS hi),
alive AS (SELECT DISTINCT ticker FROM daily_bars, w WHERE date > w.lo AND date <= w.hi),
r AS (SELECT ticker, min(pe) AS lo_pe, max(pe) AS hi_pe FROM daily_pe, w WHERE date > w.lo AND date <= w.hi
      GROUP BY ticker)
SELECT a.ticker, r.lo_pe AS pe_range_low_5y, r.hi_pe AS pe_range_high_5y
FROM alive a LEFT JOIN r ON r.ticker = a.ticker
