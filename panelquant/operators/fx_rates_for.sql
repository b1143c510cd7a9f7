-- Rate into USD for (currency, date) pairs named fx_pairs, with the source of the rate.
WITH v AS (SELECT DISTINCT base, quote, date, close FROM fx_rates WHERE close IS NOT NULL AND NOT isnan(close)),
p AS (SELECT DISTINCT currency, date FROM fx_pairs),
d AS (
  SELECT p.currency, p.date, arg_max(v.close, v.date) AS direct
  FROM p JOIN v ON v.base = p.currency AND v.quote = 'USD' AND v.date BETWEEN p.date - 6 AND p.date
  GROUP BY p.currency, p.date
),
i AS (
  SELECT p.currency, p.date, arg_max(v.close, v.date) AS inverse
  FROM p JOIN v ON v.base = 'USD' AND v.quote = p.currency AND v.date BETWEEN p.date - 6 AND p.date
  GROUP BY p.currency, p.date
)
SELECT p.currency, p.date,
       CASE WHEN p.currency = 'USD' THEN 1.0
            WHEN d.direct IS NOT NULL THEN d.direct
            WHEN i.inverse IS NOT NULL AND i.inverse <> 0 THEN 1.0 / i.inverse
            ELSE 1.0 END AS rate,
       CASE WHEN p.currency = 'USD' THEN 'same'
            WHEN d.direct IS NOT NULL THEN 'direct'
            WHEN i.inverse IS NOT NULL AND i.inverse <> 0 THEN 'inverse'
            ELSE 'default' END AS fx_source
FROM p
LEFT JOIN d ON d.currency = p.currency AND d.date = p.date
LEFT JOIN i ON i.currency = p.currency AND i.date = p.date
