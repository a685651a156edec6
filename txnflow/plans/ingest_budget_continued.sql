SELECT good.* EXCLUDE (row_id)
FROM {{publishable_rows}} AS good JOIN export_rows USING (row_id)
QUALIFY row_number() OVER (PARTITION BY export_name ORDER BY row_id) <= 2 * 60
