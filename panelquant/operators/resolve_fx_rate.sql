-- Rates for the reporting currency of every current quote.
-- uses: scan_quotes
WITH fx_pairs AS (SELECT reporting_currency AS currency, date FROM scan_quotes)
SELECT * FROM (
-- include: fx_rates_for
)
