-- Next year's average estimate times the 25th and 50th percentiles.
-- uses: complete_valuations
SELECT ticker, forward_pe_perc_25 * analyst_eps_range_avg_p1y AS estimated_1yr_forward_price_low,
       forward_pe_perc_50 * analyst_eps_range_avg_p1y AS estimated_1yr_forward_price_high
FROM complete_valuations
