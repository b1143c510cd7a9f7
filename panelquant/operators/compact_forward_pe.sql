-- Latest batch per ticker and date of the forward P/E log.
SELECT ticker, date, forward_pe, batch_id FROM forward_pe_log
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY batch_id DESC) = 1
