-- Exact interpolated quartiles of each ticker's compacted forward P/E, NULL under four values.
-- uses: compact_forward_pe
WITH v AS (SELECT ticker, CASE WHEN isnan(forward_pe) THEN NULL ELSE forward_pe END AS x FROM compact_forward_pe),
q AS (SELECT ticker, count(x) AS n, quantile_cont(x, [0.25, 0.5, 0.75]) AS qs FROM v GROUP BY ticker)
SELECT ticker, n AS n_values,
       CASE WHEN n >= 4 THEN CAST(qs[1] AS DOUBLE) END AS forward_pe_perc_25,
       CASE WHEN n >= 4 THEN CAST(qs[2] AS DOUBLE) END AS forward_pe_perc_50,
       CASE WHEN n >= 4 THEN CAST(qs[3] AS DOUBLE) END AS forward_pe_perc_75
FROM q
