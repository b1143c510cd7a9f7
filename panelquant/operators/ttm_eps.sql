-- Sum of a row's EPS and the three rows before it, all four present.
-- uses: quarterly_eps
SELECT ticker, period_end, eps,
       CASE WHEN count(eps) OVER w = 4 THEN sum(eps) OVER w END AS ttm_eps
FROM quarterly_eps
WINDOW w AS (PARTITION BY ticker ORDER BY period_end ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
