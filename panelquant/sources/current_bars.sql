-- The current message of every (ticker, date): latest received_at, ties to the larger bar_id; NaN prices as NULL.
SELECT ticker, date, bar_id, received_at,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, bar_id DESC) = 1
