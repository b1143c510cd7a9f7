-- Forward EPS times the 25th and 75th forward P/E percentiles per current quote.
-- uses: scan_quotes, forward_pe_quartiles
SELECT q.ticker, q.date, q.forward_eps, f.forward_pe_perc_25, f.forward_pe_perc_75,
       q.forward_eps * f.forward_pe_perc_25 AS band_low, q.forward_eps * f.forward_pe_perc_75 AS band_high
FROM scan_quotes q LEFT JOIN forward_pe_quartiles f ON f.ticker = q.ticker
