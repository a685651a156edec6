SELECT row_id,
       CASE WHEN regexp_matches(transaction_date, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(transaction_date AS TIMESTAMPTZ) END AS transactiondate,
       CASE WHEN regexp_matches(previous_transaction_date, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(previous_transaction_date AS TIMESTAMPTZ) END AS previoustransactiondate,
       replace(strftime(timezone('UTC', transactiondate), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           AS transactiondate_iso,
       replace(strftime(timezone('UTC', previoustransactiondate), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           AS previoustransactiondate_iso
FROM export_rows
