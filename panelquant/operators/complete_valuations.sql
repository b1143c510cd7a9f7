-- Latest valuations with all eight values and positive trailing EPS, by ticker.
-- uses: latest_valuation
SELECT * FROM latest_valuation
WHERE estimated_forward_price_low IS NOT NULL AND estimated_forward_price_high IS NOT NULL
  AND forward_pe IS NOT NULL AND forward_eps IS NOT NULL AND trailing_eps IS NOT NULL
  AND forward_pe_perc_25 IS NOT NULL AND forward_pe_perc_50 IS NOT NULL
  AND analyst_eps_range_avg_p1y IS NOT NULL AND trailing_eps > 0
ORDER BY ticker
