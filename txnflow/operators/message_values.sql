-- Each non-null member of a message in the type that its key calls for, and whether that failed.
SELECT *, CASE WHEN key IN ('transactionamount', 'accountbalance') THEN number IS NULL
               WHEN key IN ('customerage', 'transactionduration', 'loginattempts') THEN whole IS NULL
               WHEN key IN ('transactiondate', 'previoustransactiondate') THEN instant IS NULL
               ELSE false END AS unreadable
FROM (
    SELECT *,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(text AS DOUBLE))
                THEN TRY_CAST(text AS DOUBLE) END AS number,
           CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(text AS INTEGER) END AS whole,
           CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try(to_timestamp(CAST(text AS BIGINT)))
                WHEN type = 'VARCHAR' AND regexp_matches(text, '^\d{4}-\d\d-\d\d')
                THEN TRY_CAST(text AS TIMESTAMPTZ) END AS instant
    FROM {{message_members}}
    WHERE type <> 'NULL'
)
