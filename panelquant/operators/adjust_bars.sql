-- Current closes and volumes back-adjusted by the ratios of later adjustments.
-- uses: current_bars
WITH adj AS (SELECT DISTINCT ticker, effective_date, kind, coalesce(ratio, 1.0) AS r FROM adjustments),
f AS (
  SELECT c.ticker, c.date, c.close, c.volume,
         coalesce((SELECT product(a.r) FROM adj a WHERE a.ticker = c.ticker AND a.effective_date > c.date), 1.0)
           AS price_factor,
         coalesce((SELECT product(a.r) FROM adj a
                   WHERE a.ticker = c.ticker AND a.effective_date > c.date AND a.kind = 'split'), 1.0)
           AS split_factor
  FROM current_bars c
)
SELECT ticker, date, close, volume, price_factor, split_factor,
       close * price_factor AS adj_close, volume / split_factor AS adj_volume
FROM f
