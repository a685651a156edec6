WITH marked AS (
    SELECT *, customeroccupation IS DISTINCT FROM lag(customeroccupation) OVER (
        PARTITION BY accountid ORDER BY transactiondate, arrival_id) AS changed
    FROM {{account_transactions}}
    WHERE customeroccupation <> ''
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY accountid ORDER BY transactiondate, arrival_id) AS version_no
    FROM marked
)
SELECT accountid, version_no, customeroccupation, min(transactiondate) AS valid_from,
       lead(valid_from) OVER (PARTITION BY accountid ORDER BY version_no) AS valid_to,
       count(*) AS transactions, valid_to IS NULL AS is_current
FROM numbered
GROUP BY accountid, version_no, customeroccupation
