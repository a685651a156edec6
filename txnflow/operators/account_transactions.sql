-- Current transactions that have an account and a date.
SELECT *, CAST(timezone('UTC', transactiondate) AS DATE) AS txn_day
FROM {{current_transactions}}
WHERE accountid <> '' AND transactiondate IS NOT NULL
