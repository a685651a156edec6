WITH bodies AS (
    SELECT DISTINCT letter_id, failed_at, from_json(if(json_valid(body), body, NULL), '[{
        "transactionid": "VARCHAR", "accountid": "VARCHAR", "transactionamount": "DOUBLE",
        "transactiondate": "VARCHAR", "transactiontype": "VARCHAR", "location": "VARCHAR",
        "deviceid": "VARCHAR", "ipaddress": "VARCHAR", "merchantid": "VARCHAR",
        "accountbalance": "DOUBLE", "previoustransactiondate": "VARCHAR", "channel": "VARCHAR",
        "customerage": "INTEGER", "customeroccupation": "VARCHAR", "transactionduration": "INTEGER",
        "loginattempts": "INTEGER", "firstname": "VARCHAR", "lastname": "VARCHAR",
        "gender": "VARCHAR", "picture": "VARCHAR"}]') AS records
    FROM dead_letters
), failed AS (
    SELECT letter_id, failed_at, generate_subscripts(records, 1) AS place,
           unnest(records, recursive := true)
    FROM bodies
)
SELECT * EXCLUDE (letter_id, failed_at, place)
FROM failed ANTI JOIN received_txns USING (transactionid)
WHERE transactionid <> ''
QUALIFY row_number() OVER (
    PARTITION BY transactionid ORDER BY failed_at DESC, letter_id DESC, place DESC) = 1
