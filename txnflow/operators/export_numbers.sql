-- Each of an export row's five numbers: its text and, if that is valid, its value.
SELECT row_id, field_name, raw_value,
       CASE WHEN field_name NOT IN ('transactionamount', 'accountbalance')
            THEN CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN TRY_CAST(bare AS INTEGER) END
            WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(bare AS DOUBLE))
            THEN TRY_CAST(bare AS DOUBLE) END AS number
FROM (
    SELECT *, trim(raw_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare
    FROM export_rows UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN (
        transaction_amount AS transactionamount, account_balance AS accountbalance,
        customer_age AS customerage, transaction_duration AS transactionduration,
        login_attempts AS loginattempts))
)
