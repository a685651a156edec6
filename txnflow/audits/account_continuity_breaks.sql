SELECT transactionid, accountid, lag(transactionid) OVER timeline AS previous_transactionid,
       lag(transactiondate) OVER timeline AS expected_date,
       coalesce(previoustransactiondate <> expected_date, false) AS date_break,
       CASE transactiontype
           WHEN 'Credit' THEN lag(accountbalance) OVER timeline + transactionamount
           WHEN 'Debit' THEN lag(accountbalance) OVER timeline - transactionamount
       END AS expected_balance,
       coalesce(abs(expected_balance - accountbalance) > 0.005, false) AS balance_break
FROM {{account_transactions}}
WINDOW timeline AS (PARTITION BY accountid ORDER BY transactiondate, arrival_id)
QUALIFY date_break OR balance_break
