-- Every ticker and session of its life, with the current close and volume.
-- uses: current_bars
WITH s AS (SELECT DISTINCT date AS session FROM sessions),
life AS (
  SELECT c.ticker, min(c.date) AS f, max(c.date) AS l
  FROM current_bars c JOIN s ON c.date = s.session
  GROUP BY c.ticker
)
SELECT life.ticker, s.session, c.close, c.volume, c.ticker IS NOT NULL AS has_bar
FROM life
JOIN s ON s.session BETWEEN life.f AND life.l
LEFT JOIN current_bars c ON c.ticker = life.ticker AND c.date = s.session
