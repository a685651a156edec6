SELECT transactionid, lag(transactionid) OVER charges AS previous_transactionid, accountid,
       merchantid, transactionamount,
       (epoch_us(transactiondate) - lag(epoch_us(transactiondate)) OVER charges) / 1e6 AS gap_seconds
FROM {{account_transactions}}
WHERE transactiontype = 'Debit' AND transactionamount > 0 AND merchantid <> ''
WINDOW charges AS (
    PARTITION BY accountid, merchantid, transactionamount ORDER BY transactiondate, arrival_id)
QUALIFY gap_seconds <= 60
