-- Snapshot rows of the members of the alphabetically first watchlist.
-- uses: valuation_snapshot, parse_watchlist
SELECT s.* FROM valuation_snapshot s
WHERE s.ticker IN (SELECT ticker FROM parse_watchlist WHERE name = (SELECT min(name) FROM watchlists))
