-- Each snapshot day's current close against that day's band.
-- uses: valuation_snapshot, current_bars
SELECT s.ticker, s.date, c.close AS price, s.estimated_forward_price_low AS band_low,
       s.estimated_forward_price_high AS band_high,
       CASE WHEN c.close IS NULL THEN NULL
            WHEN c.close < s.estimated_forward_price_low THEN 'Below'
            WHEN c.close > s.estimated_forward_price_high THEN 'Above'
            ELSE 'Within' END AS position
FROM valuation_snapshot s LEFT JOIN current_bars c ON c.ticker = s.ticker AND c.date = s.date
WHERE s.estimated_forward_price_low IS NOT NULL AND s.estimated_forward_price_high IS NOT NULL
