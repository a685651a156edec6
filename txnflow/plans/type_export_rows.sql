WITH numbers AS (
    SELECT row_id, map(list(field_name), list(number)) AS value
    FROM {{export_numbers}}
    GROUP BY row_id
    HAVING count(number) = 5
)
SELECT row_id, transaction_id AS transactionid, account_id AS accountid,
       value['transactionamount'] AS transactionamount, transaction_date AS transactiondate,
       transaction_type AS transactiontype, location, device_id AS deviceid,
       ip_address AS ipaddress, merchant_id AS merchantid, value['accountbalance'] AS accountbalance,
       previous_transaction_date AS previoustransactiondate, channel,
       CAST(value['customerage'] AS INTEGER) AS customerage, customer_occupation AS customeroccupation,
       CAST(value['transactionduration'] AS INTEGER) AS transactionduration,
       CAST(value['loginattempts'] AS INTEGER) AS loginattempts
FROM export_rows JOIN numbers USING (row_id)
