WITH stored AS (
    SELECT * EXCLUDE (arrival_id, received_at) FROM {{current_transactions}}
), published AS (
    SELECT * EXCLUDE (msg_partition, msg_offset, msg_timestamp, fault)
    FROM {{decoded_records}}
    WHERE fault IS NULL AND transactionid <> ''
    QUALIFY row_number() OVER (
        PARTITION BY transactionid ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT *, 'kept' AS origin FROM stored ANTI JOIN published USING (transactionid)
UNION ALL
SELECT *, 'updated' FROM published SEMI JOIN stored USING (transactionid)
UNION ALL
SELECT *, 'inserted' FROM published ANTI JOIN stored USING (transactionid)
