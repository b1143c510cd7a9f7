-- The 26 snapshot columns per current quote; the five-year P/E range by a direct range join.
-- uses: scan_quotes, daily_pe, pivot_estimates, forward_pe_quartiles
WITH r AS (
  SELECT q.ticker, q.date, min(p.pe) AS pe_range_low_5y, max(p.pe) AS pe_range_high_5y
  FROM scan_quotes q JOIN daily_pe p
    ON p.ticker = q.ticker AND p.date <= q.date AND p.date > CAST(q.date - INTERVAL 60 MONTH AS DATE)
  GROUP BY q.ticker, q.date
)
SELECT q.ticker, q.date, q.trailing_eps, q.forward_eps, q.trailing_pe, q.forward_pe,
       r.pe_range_low_5y, r.pe_range_high_5y,
       e.analyst_eps_range_low_0q, e.analyst_eps_range_high_0q, e.analyst_eps_range_low_p1q,
       e.analyst_eps_range_high_p1q, e.analyst_eps_range_low_0y, e.analyst_eps_range_high_0y,
       e.analyst_eps_range_low_p1y, e.analyst_eps_range_high_p1y,
       f.forward_pe_perc_25, f.forward_pe_perc_50, f.forward_pe_perc_75,
       q.forward_eps * f.forward_pe_perc_25 AS estimated_forward_price_low,
       q.forward_eps * f.forward_pe_perc_75 AS estimated_forward_price_high,
       q.trailing_peg_ratio AS peg_ratio,
       e.analyst_eps_range_avg_0q, e.analyst_eps_range_avg_p1q, e.analyst_eps_range_avg_0y,
       e.analyst_eps_range_avg_p1y
FROM scan_quotes q
LEFT JOIN r ON r.ticker = q.ticker AND r.date = q.date
LEFT JOIN pivot_estimates e ON e.ticker = q.ticker AND e.date = q.date
LEFT JOIN forward_pe_quartiles f ON f.ticker = q.ticker
