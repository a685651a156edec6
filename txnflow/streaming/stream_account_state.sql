SELECT accountid, min(transactiondate) OVER account AS first_seen, transactiondate AS last_seen,
       transactionid AS last_transactionid, accountbalance AS balance, location AS last_location,
       deviceid AS last_deviceid, count(*) OVER account AS messages
FROM {{decoded_records}}
WHERE accountid <> '' AND transactiondate IS NOT NULL AND accountbalance IS NOT NULL
WINDOW account AS (PARTITION BY accountid)
QUALIFY row_number() OVER (
    account ORDER BY transactiondate DESC, msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
