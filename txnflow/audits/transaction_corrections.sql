WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY transactionid ORDER BY arrival_id) AS version
    FROM received_txns
    WHERE transactionid <> ''
)
SELECT b.arrival_id, b.transactionid, a.arrival_id AS previous_arrival_id,
       concat_ws(',',
           if(a.accountid IS DISTINCT FROM b.accountid, 'accountid', NULL),
           if(a.transactionamount IS DISTINCT FROM b.transactionamount, 'transactionamount', NULL),
           if(a.transactiondate IS DISTINCT FROM b.transactiondate, 'transactiondate', NULL),
           if(a.transactiontype IS DISTINCT FROM b.transactiontype, 'transactiontype', NULL),
           if(a.location IS DISTINCT FROM b.location, 'location', NULL),
           if(a.deviceid IS DISTINCT FROM b.deviceid, 'deviceid', NULL),
           if(a.ipaddress IS DISTINCT FROM b.ipaddress, 'ipaddress', NULL),
           if(a.merchantid IS DISTINCT FROM b.merchantid, 'merchantid', NULL),
           if(a.accountbalance IS DISTINCT FROM b.accountbalance, 'accountbalance', NULL),
           if(a.previoustransactiondate IS DISTINCT FROM b.previoustransactiondate,
              'previoustransactiondate', NULL),
           if(a.channel IS DISTINCT FROM b.channel, 'channel', NULL),
           if(a.customerage IS DISTINCT FROM b.customerage, 'customerage', NULL),
           if(a.customeroccupation IS DISTINCT FROM b.customeroccupation,
              'customeroccupation', NULL),
           if(a.transactionduration IS DISTINCT FROM b.transactionduration,
              'transactionduration', NULL),
           if(a.loginattempts IS DISTINCT FROM b.loginattempts, 'loginattempts', NULL)
       ) AS changed_fields,
       a.transactionamount AS old_amount, b.transactionamount AS new_amount
FROM versions AS a
JOIN versions AS b ON b.transactionid = a.transactionid AND b.version = a.version + 1
WHERE changed_fields <> ''
