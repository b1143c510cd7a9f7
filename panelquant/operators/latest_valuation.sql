-- Latest non-NULL value of each of eight columns per ticker, and the latest date.
-- uses: valuation_snapshot
SELECT ticker,
  arg_max(estimated_forward_price_low, date) FILTER (WHERE estimated_forward_price_low IS NOT NULL) AS estimated_forward_price_low,
  arg_max(estimated_forward_price_high, date) FILTER (WHERE estimated_forward_price_high IS NOT NULL) AS estimated_forward_price_high,
  arg_max(forward_pe, date) FILTER (WHERE forward_pe IS NOT NULL) AS forward_pe,
  arg_max(forward_eps, date) FILTER (WHERE forward_eps IS NOT NULL) AS forward_eps,
  arg_max(trailing_eps, date) FILTER (WHERE trailing_eps IS NOT NULL) AS trailing_eps,
  arg_max(forward_pe_perc_25, date) FILTER (WHERE forward_pe_perc_25 IS NOT NULL) AS forward_pe_perc_25,
  arg_max(forward_pe_perc_50, date) FILTER (WHERE forward_pe_perc_50 IS NOT NULL) AS forward_pe_perc_50,
  arg_max(analyst_eps_range_avg_p1y, date) FILTER (WHERE analyst_eps_range_avg_p1y IS NOT NULL) AS analyst_eps_range_avg_p1y,
  max(date) AS latest_date
FROM valuation_snapshot GROUP BY ticker
