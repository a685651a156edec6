-- The last arrival of each transaction in the store.
SELECT *
FROM received_txns
WHERE transactionid <> ''
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY arrival_id DESC) = 1
