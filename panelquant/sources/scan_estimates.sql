-- Estimates of the latest fetch of each ticker and date, four periods, copies once.
WITH e AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY ticker, date) AS latest FROM analyst_estimates
)
SELECT DISTINCT ticker, date, period, fetched_at,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(avg) THEN NULL ELSE avg END AS avg
FROM e WHERE fetched_at = latest AND period IN ('0q', '+1q', '0y', '+1y')
