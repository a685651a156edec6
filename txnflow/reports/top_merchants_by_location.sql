SELECT town,
       CAST(row_number() OVER (PARTITION BY town ORDER BY count(*) DESC, merchantid) AS INTEGER)
           AS merchant_rank,
       merchantid, count(*) AS transactions, count(DISTINCT nullif(accountid, '')) AS accounts,
       sum(transactionamount) AS amount_total,
       count(*) / sum(count(*)) OVER (PARTITION BY town) AS town_share
FROM (SELECT *, lower(trim(location, ' ')) AS town FROM {{current_transactions}})
WHERE town <> '' AND merchantid <> ''
GROUP BY town, merchantid
QUALIFY merchant_rank <= 5
