WITH fields AS (
    SELECT unnest(names) AS field_name, CAST(generate_subscripts(names, 1) AS INTEGER) AS field_no
    FROM (SELECT ['transactionid', 'accountid', 'transactionamount', 'transactiondate',
                  'transactiontype', 'location', 'deviceid', 'ipaddress', 'merchantid',
                  'accountbalance', 'previoustransactiondate', 'channel', 'customerage',
                  'customeroccupation', 'transactionduration', 'loginattempts', 'firstname',
                  'lastname', 'gender', 'picture'] AS names)
), messages AS {{message_documents}}, members AS {{message_members}}, filled AS {{message_values}}
SELECT field_name, field_no,
       (SELECT count(*) FROM messages WHERE doc IS NULL) AS not_object,
       (SELECT count(doc) FROM messages) - (SELECT count(*) FROM members WHERE key = field_name)
           AS key_absent,
       (SELECT count(*) FROM members WHERE key = field_name AND type = 'NULL') AS json_null,
       (SELECT count(*) FROM filled WHERE key = field_name AND filled.unreadable) AS unreadable,
       (SELECT count(*) FROM filled WHERE key = field_name AND NOT filled.unreadable AND text = '')
           AS empty_text,
       (SELECT count(*) FROM filled WHERE key = field_name AND NOT filled.unreadable AND text <> '')
           AS valid
FROM fields
