WITH active AS (
    SELECT accountid, txn_day, count(*) AS transactions,
           last(accountbalance ORDER BY transactiondate, arrival_id) AS balance
    FROM {{account_transactions}}
    WHERE accountbalance IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT accountid,
           CAST(unnest(generate_series(min(txn_day), max(txn_day), INTERVAL 1 DAY)) AS DATE)
               AS balance_day
    FROM active
    GROUP BY accountid
)
SELECT days.accountid, balance_day, balance, if(balance_day = txn_day, transactions, 0) AS transactions,
       CAST(balance_day - txn_day AS INTEGER) AS idle_days
FROM days ASOF JOIN active ON days.accountid = active.accountid AND balance_day >= txn_day
