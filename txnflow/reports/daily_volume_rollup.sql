SELECT CAST(grouping(txn_day) + grouping(channel) + grouping(transactiontype) AS INTEGER)
           AS rollup_level,
       txn_day, channel, transactiontype, count(*) AS transactions,
       count(DISTINCT nullif(accountid, '')) AS accounts, sum(transactionamount) AS amount_total,
       max(transactionamount) AS amount_max
FROM (
    SELECT accountid, transactionamount, CAST(timezone('UTC', transactiondate) AS DATE) AS txn_day,
           coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel,
           coalesce(nullif(lower(trim(transactiontype, ' ')), ''), 'unknown') AS transactiontype
    FROM {{current_transactions}}
    WHERE transactiondate IS NOT NULL
)
GROUP BY ROLLUP (txn_day, channel, transactiontype)
HAVING count(*) > 0
