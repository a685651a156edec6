SELECT row_number() OVER (ORDER BY transactiondate NULLS LAST, arrival_id) - 1 AS seq,
       seq // 1000 AS segment_no, * EXCLUDE (arrival_id, received_at)
FROM received_txns
