SELECT transactionid, accountid, lag(transactionid) OVER timeline AS previous_transactionid,
       lag(town) OVER timeline AS from_town, town AS to_town,
       (epoch_us(transactiondate) - lag(epoch_us(transactiondate)) OVER timeline) / 1e6 AS gap_seconds
FROM (SELECT *, lower(trim(location, ' ')) AS town FROM {{account_transactions}})
WHERE town <> ''
WINDOW timeline AS (PARTITION BY accountid ORDER BY transactiondate, arrival_id)
QUALIFY from_town <> to_town AND gap_seconds <= 3600
