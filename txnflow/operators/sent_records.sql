-- Decoded records with their dates as the ISO text that the receiver gets.
SELECT * REPLACE (
    replace(strftime(timezone('UTC', transactiondate), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        AS transactiondate,
    replace(strftime(timezone('UTC', previoustransactiondate), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        AS previoustransactiondate)
FROM {{decoded_records}}
