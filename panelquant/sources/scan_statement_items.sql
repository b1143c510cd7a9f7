-- Current Net Income and Share Issued per ticker and quarter (latest fetch, NaN as NULL).
WITH cur AS (
  SELECT ticker, period_end, item, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM statements
  WHERE item IN ('Net Income', 'Share Issued')
  QUALIFY row_number() OVER (PARTITION BY ticker, period_end, item ORDER BY fetched_at DESC) = 1
)
SELECT ticker, period_end,
       max(v) FILTER (WHERE item = 'Net Income') AS net_income,
       max(v) FILTER (WHERE item = 'Share Issued') AS shares_issued,
       count(*) FILTER (WHERE item = 'Net Income') > 0 AND count(*) FILTER (WHERE item = 'Share Issued') > 0
         AS has_both
FROM cur GROUP BY ticker, period_end
