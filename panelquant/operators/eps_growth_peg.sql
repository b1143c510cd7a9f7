-- EPS growth and the PEG computed from it.
-- uses: complete_valuations
WITH g AS (
  SELECT ticker, forward_pe,
         CASE WHEN trailing_eps > 0 THEN (forward_eps - trailing_eps) / trailing_eps END AS eps_growth
  FROM complete_valuations
)
SELECT ticker, eps_growth, CASE WHEN eps_growth > 0 THEN forward_pe / (eps_growth * 100) END AS peg_ratio FROM g
