WITH history AS {{current_transactions}}, checked AS (
    SELECT *,
           (SELECT max(h.transactionamount) FROM history AS h WHERE h.accountid = m.accountid)
               AS history_max,
           NOT EXISTS (FROM history AS h WHERE h.accountid = m.accountid) AS unknown_account,
           EXISTS (FROM history AS h WHERE h.accountid = m.accountid AND h.deviceid = m.deviceid)
               AS known_device
    FROM {{decoded_records}} AS m
    WHERE accountid <> ''
)
SELECT msg_partition, msg_offset, transactionid, accountid, history_max, unknown_account,
       coalesce(transactionamount > history_max, false) AS above_max,
       coalesce(deviceid <> '' AND NOT known_device, false) AS new_device
FROM checked
WHERE unknown_account OR above_max OR new_device
