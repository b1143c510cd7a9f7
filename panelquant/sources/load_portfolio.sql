-- Typed positions of known accounts: plain decimals only, whole quantities only.
WITH a AS (
  SELECT account_id,
         regexp_replace(cash, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+$', '', 'g') AS t
  FROM accounts
),
p AS (
  SELECT account_id, ticker,
         regexp_replace(qty, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+$', '', 'g') AS q,
         regexp_replace(unrealized_plpc, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+$', '', 'g') AS u
  FROM positions
),
typed AS (
  SELECT p.account_id, p.ticker,
         CASE WHEN regexp_full_match(a.t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(a.t AS DOUBLE) END AS cash,
         CASE WHEN regexp_full_match(p.q, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(p.q AS DOUBLE) END AS qd,
         CASE WHEN regexp_full_match(p.u, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(p.u AS DOUBLE) END AS unrealized_plpc
  FROM p JOIN a ON a.account_id = p.account_id
)
SELECT account_id, ticker, cash,
       CASE WHEN qd = floor(qd) THEN CAST(qd AS BIGINT) END AS qty, unrealized_plpc
FROM typed
