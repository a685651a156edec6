WITH alerts AS (
    SELECT 'amount_outliers' AS rule, transactionid FROM {{amount_outliers}}
    UNION ALL SELECT 'rapid_location_changes', transactionid FROM {{rapid_location_changes}}
    UNION ALL SELECT 'double_charges', transactionid FROM {{double_charges}}
    UNION ALL SELECT 'all_transactions', transactionid FROM {{current_transactions}}
), judged AS (
    SELECT rule, count(*) AS alerts, count(is_fraud) AS reviewed,
           count(*) FILTER (is_fraud) AS confirmed, confirmed / nullif(reviewed, 0) AS "precision"
    FROM alerts LEFT JOIN {{verdicts}} USING (transactionid)
    GROUP BY rule
), baseline AS (
    SELECT * FROM judged WHERE rule = 'all_transactions'
)
SELECT *, confirmed / (SELECT nullif(confirmed, 0) FROM baseline) AS recall,
       "precision" / (SELECT nullif("precision", 0) FROM baseline) AS lift
FROM judged
