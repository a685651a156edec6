SELECT * EXCLUDE (closing_balance),
       lag(closing_balance IGNORE NULLS) OVER (PARTITION BY accountid ORDER BY month_start)
           AS opening_balance,
       closing_balance
FROM (
    SELECT accountid, CAST(date_trunc('month', txn_day) AS DATE) AS month_start,
           count(*) AS transactions,
           coalesce(sum(transactionamount) FILTER (transactiontype = 'Debit'), 0) AS debit_total,
           coalesce(sum(transactionamount) FILTER (transactiontype = 'Credit'), 0) AS credit_total,
           last(accountbalance ORDER BY transactiondate, arrival_id)
               FILTER (accountbalance IS NOT NULL) AS closing_balance
    FROM {{account_transactions}}
    GROUP BY ALL
)
