-- Twelve analyst range columns per ticker and date.
-- uses: normalize_estimates
SELECT ticker, date,
  max(low_usd) FILTER (WHERE period = '0q') AS analyst_eps_range_low_0q,
  max(high_usd) FILTER (WHERE period = '0q') AS analyst_eps_range_high_0q,
  max(avg_usd) FILTER (WHERE period = '0q') AS analyst_eps_range_avg_0q,
  max(low_usd) FILTER (WHERE period = '+1q') AS analyst_eps_range_low_p1q,
  max(high_usd) FILTER (WHERE period = '+1q') AS analyst_eps_range_high_p1q,
  max(avg_usd) FILTER (WHERE period = '+1q') AS analyst_eps_range_avg_p1q,
  max(low_usd) FILTER (WHERE period = '0y') AS analyst_eps_range_low_0y,
  max(high_usd) FILTER (WHERE period = '0y') AS analyst_eps_range_high_0y,
  max(avg_usd) FILTER (WHERE period = '0y') AS analyst_eps_range_avg_0y,
  max(low_usd) FILTER (WHERE period = '+1y') AS analyst_eps_range_low_p1y,
  max(high_usd) FILTER (WHERE period = '+1y') AS analyst_eps_range_high_p1y,
  max(avg_usd) FILTER (WHERE period = '+1y') AS analyst_eps_range_avg_p1y
FROM normalize_estimates GROUP BY ticker, date
