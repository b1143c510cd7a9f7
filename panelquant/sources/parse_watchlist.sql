-- Clean, de-duplicated upper-case tickers of each watchlist with their first position.
WITH e AS (
  SELECT w.name, x.i,
         upper(regexp_replace(x.v, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+$', '', 'g')) AS t
  FROM watchlists w, unnest(string_split(w.tickers, ',')) WITH ORDINALITY AS x(v, i)
  WHERE w.tickers IS NOT NULL
),
k AS (SELECT name, t, min(i) AS first_i FROM e WHERE t <> '' GROUP BY name, t)
SELECT name, t AS ticker, CAST(row_number() OVER (PARTITION BY name ORDER BY first_i) - 1 AS INTEGER) AS position,
       t IN (SELECT ticker FROM daily_bars) AS known
FROM k
