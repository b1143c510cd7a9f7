-- Latest close against the latest forward price band.
-- uses: latest_valuation, latest_close
SELECT v.ticker, c.close AS price, v.estimated_forward_price_low AS band_low,
       v.estimated_forward_price_high AS band_high,
       CASE WHEN c.close IS NULL THEN NULL
            WHEN c.close < v.estimated_forward_price_low THEN 'Below'
            WHEN c.close > v.estimated_forward_price_high THEN 'Above'
            ELSE 'Within' END AS position
FROM latest_valuation v LEFT JOIN latest_close c ON c.ticker = v.ticker
WHERE v.estimated_forward_price_low IS NOT NULL AND v.estimated_forward_price_high IS NOT NULL
