-- The ten highest five-session dollar volumes per session.
-- uses: average_dollar_volume
SELECT session, CAST(rank AS INTEGER) AS rank, ticker, adv_5 FROM (
  SELECT session, ticker, adv_5,
         row_number() OVER (PARTITION BY session ORDER BY adv_5 DESC, ticker) AS rank
  FROM average_dollar_volume
) WHERE rank <= 10
