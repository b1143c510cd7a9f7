-- Truncated MACD signal straight from its definition: weighted means over explicit look-backs.
-- uses: grid
WITH pairs AS (
  SELECT g.ticker, g.session, g.i, h.i AS j, h.close AS x
  FROM grid g JOIN grid h ON h.ticker = g.ticker AND h.i BETWEEN g.i - 25 AND g.i
),
ew AS (
  SELECT ticker, session, i,
         sum(x * power(1 - 2.0 / 13, i - j)) FILTER (WHERE i - j < 12)
           / sum(power(1 - 2.0 / 13, i - j)) FILTER (WHERE i - j < 12) AS ew12,
         count(x) FILTER (WHERE i - j < 12) AS n12,
         sum(x * power(1 - 2.0 / 27, i - j)) / sum(power(1 - 2.0 / 27, i - j)) AS ew26,
         count(x) AS n26
  FROM pairs GROUP BY ticker, session, i
),
line AS (
  SELECT ticker, session, i, CASE WHEN n12 = 12 AND n26 = 26 THEN ew12 - ew26 END AS line FROM ew
),
sig AS (
  SELECT a.ticker, a.session,
         sum(b.line * power(1 - 2.0 / 10, a.i - b.i)) / sum(power(1 - 2.0 / 10, a.i - b.i)) AS s,
         count(b.line) AS n
  FROM line a JOIN line b ON b.ticker = a.ticker AND b.i BETWEEN a.i - 8 AND a.i
  GROUP BY a.ticker, a.session
)
SELECT g.ticker, g.session, CASE WHEN sig.n = 9 THEN sig.s END AS macd_signal
FROM grid g LEFT JOIN sig ON sig.ticker = g.ticker AND sig.session = g.session
