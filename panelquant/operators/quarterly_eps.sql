-- Net income over shares issued for periods with both items.
-- uses: scan_statement_items
SELECT ticker, period_end, net_income, shares_issued, net_income / NULLIF(shares_issued, 0) AS eps
FROM scan_statement_items WHERE has_both
