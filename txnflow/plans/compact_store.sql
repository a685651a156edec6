SELECT * EXCLUDE (received_at), count(*) OVER versions AS copies,
       min(received_at) OVER versions AS first_received_at
FROM received_txns
WHERE transactionid <> ''
WINDOW versions AS (PARTITION BY transactionid)
QUALIFY arrival_id = max(arrival_id) OVER versions
