-- Each current close over the latest TTM EPS with period_end on or before the day, positive only.
-- uses: current_bars, ttm_eps
WITH c AS (SELECT ticker, date, close FROM current_bars WHERE close IS NOT NULL),
t AS (SELECT ticker, period_end, ttm_eps FROM ttm_eps WHERE ttm_eps IS NOT NULL),
j AS (SELECT c.ticker, c.date, c.close, t.period_end, t.ttm_eps FROM c ASOF JOIN t
      ON c.ticker = t.ticker AND c.date >= t.period_end)
SELECT ticker, date, close, period_end AS ttm_period_end, ttm_eps, close / ttm_eps AS pe
FROM j WHERE ttm_eps > 0
