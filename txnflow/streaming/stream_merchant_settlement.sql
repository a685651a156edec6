SELECT merchantid, transactiondate::DATE AS txn_day, count(*) AS transactions,
       coalesce(sum(transactionamount) FILTER (transactiontype = 'Debit'), 0) AS debit_total,
       coalesce(sum(transactionamount) FILTER (transactiontype = 'Credit'), 0) AS credit_total
FROM {{upsert_topic_into_store}}
WHERE merchantid <> '' AND transactiondate IS NOT NULL
GROUP BY ALL
