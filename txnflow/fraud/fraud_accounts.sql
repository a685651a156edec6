-- Accounts with a transaction whose verdict is fraud.
SELECT DISTINCT accountid
FROM {{current_transactions}} JOIN {{verdicts}} USING (transactionid)
WHERE is_fraud AND accountid <> ''
