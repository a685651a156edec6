SELECT * EXCLUDE (row_id)
FROM {{publishable_rows}} ANTI JOIN {{decoded_records}} USING (transactionid)
WHERE transactionid <> ''
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY row_id DESC) = 1
