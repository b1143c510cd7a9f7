-- The nine-column report, rounded half to even, by ticker.
-- uses: complete_valuations, latest_close
WITH j AS (
  SELECT v.*, c.close AS p,
         CASE WHEN v.trailing_eps > 0 THEN (v.forward_eps - v.trailing_eps) / v.trailing_eps END AS g
  FROM complete_valuations v LEFT JOIN latest_close c ON c.ticker = v.ticker
)
SELECT ticker,
       round_even(p * 100, 0) / 100 AS current_price,
       CASE WHEN p IS NULL THEN NULL WHEN p < estimated_forward_price_low THEN 'Below'
            WHEN p > estimated_forward_price_high THEN 'Above' ELSE 'Within' END AS position,
       round_even(estimated_forward_price_low * 100, 0) / 100 AS estimated_forward_price_low,
       round_even(estimated_forward_price_high * 100, 0) / 100 AS estimated_forward_price_high,
       round_even(forward_pe_perc_25 * analyst_eps_range_avg_p1y * 100, 0) / 100 AS estimated_1yr_forward_price_low,
       round_even(forward_pe_perc_50 * analyst_eps_range_avg_p1y * 100, 0) / 100 AS estimated_1yr_forward_price_high,
       round_even(CASE WHEN g > 0 THEN forward_pe / (g * 100) END * 100, 0) / 100 AS peg_ratio,
       latest_date
FROM j ORDER BY ticker
