SELECT accountid, window_start, count(DISTINCT transactionid) AS transactions,
       max(transactionamount) AS amount_max
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, transactiondate) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{decoded_records}}
    WHERE transactiondate IS NOT NULL AND accountid <> '' AND transactionid <> ''
)
GROUP BY accountid, window_start
HAVING transactions >= 4
