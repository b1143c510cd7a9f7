-- Latest fetch per ticker and date with NaN cleaned and the reporting currency.
WITH q AS (
  SELECT * FROM quotes
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
)
SELECT ticker, date, fetched_at,
       CASE WHEN isnan(trailing_eps) THEN NULL ELSE trailing_eps END AS trailing_eps,
       CASE WHEN isnan(forward_eps) THEN NULL ELSE forward_eps END AS forward_eps,
       CASE WHEN isnan(trailing_pe) THEN NULL ELSE trailing_pe END AS trailing_pe,
       CASE WHEN isnan(forward_pe) THEN NULL ELSE forward_pe END AS forward_pe,
       CASE WHEN isnan(trailing_peg_ratio) THEN NULL ELSE trailing_peg_ratio END AS trailing_peg_ratio,
       financial_currency, currency,
       coalesce(NULLIF(financial_currency, ''), NULLIF(currency, ''), 'USD') AS reporting_currency
FROM q
