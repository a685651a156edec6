WITH e AS (
    SELECT *, count(*) OVER (PARTITION BY transactionid) AS copies
    FROM {{type_export_rows}}
    WHERE transactionid <> ''
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY row_id DESC) = 1
), t AS (
    SELECT *, count(*) OVER (PARTITION BY transactionid) AS copies
    FROM {{decoded_records}}
    WHERE transactionid <> ''
    QUALIFY row_number() OVER (
        PARTITION BY transactionid ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT transactionid,
       CASE WHEN t.copies IS NULL THEN 'export_only'
            WHEN e.copies IS NULL THEN 'topic_only'
            WHEN e.accountid IS NOT DISTINCT FROM t.accountid
                 AND e.transactionamount IS NOT DISTINCT FROM t.transactionamount
                 AND e.merchantid IS NOT DISTINCT FROM t.merchantid THEN 'match'
            ELSE 'mismatch' END AS status,
       coalesce(e.copies, 0) AS export_copies, coalesce(t.copies, 0) AS topic_copies,
       e.transactionamount AS export_amount, t.transactionamount AS topic_amount
FROM e FULL JOIN t USING (transactionid)
