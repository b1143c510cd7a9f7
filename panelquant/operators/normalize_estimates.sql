-- Estimates in USD at the rate of the quote's reporting currency on the estimate date.
-- uses: scan_estimates, scan_quotes
WITH e AS (
  SELECT e.*, coalesce(q.reporting_currency, 'USD') AS currency
  FROM scan_estimates e LEFT JOIN scan_quotes q ON q.ticker = e.ticker AND q.date = e.date
),
fx_pairs AS (SELECT currency, date FROM e),
rates AS (
-- include: fx_rates_for
)
SELECT e.ticker, e.date, e.period, e.currency, r.rate, r.fx_source,
       e.low * r.rate AS low_usd, e.high * r.rate AS high_usd, e.avg * r.rate AS avg_usd
FROM e LEFT JOIN rates r ON r.currency = e.currency AND r.date = e.date
