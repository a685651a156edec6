WITH published AS (
    SELECT row_id, transactionamount, dates.transactiondate IS NULL AS undated,
           transactionid <> '' AND row_id > min(row_id) OVER (PARTITION BY transactionid) AS repeated
    FROM {{publishable_rows}} JOIN {{export_dates_to_iso}} AS dates USING (row_id)
)
SELECT export_name, count(*) AS rows_read, count(*) - count(typed.row_id) AS bad_number_rows,
       count(typed.row_id) - count(published.row_id) AS failed_lookup_rows,
       count(published.row_id) AS published_rows,
       coalesce(sum(published.transactionamount), 0) AS amount_total,
       count(*) FILTER (undated) AS undated_rows, count(*) FILTER (repeated) AS repeated_rows
FROM export_rows
LEFT JOIN {{type_export_rows}} AS typed ON typed.row_id = export_rows.row_id
LEFT JOIN published ON published.row_id = export_rows.row_id
GROUP BY export_name
