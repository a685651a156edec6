SELECT arrival_id, transactionid, string_agg(member.key, ',' ORDER BY member.id) AS missing_fields
FROM (SELECT arrival_id, transactionid, to_json(stored) AS record FROM received_txns AS stored),
     json_each(record) AS member
WHERE member.type = 'NULL'
GROUP BY ALL
