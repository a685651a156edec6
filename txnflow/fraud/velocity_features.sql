SELECT transactionid, accountid,
       count(*) OVER (timeline RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS count_1h,
       count(*) OVER (timeline RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS count_24h,
       count(*) OVER (timeline RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS count_7d,
       coalesce(sum(abs(transactionamount))
           OVER (timeline RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING), 0) AS amount_24h,
       (micros - max(micros) OVER (timeline RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6
           AS seconds_since_last
FROM (SELECT *, epoch_us(transactiondate) AS micros FROM {{account_transactions}})
WINDOW timeline AS (PARTITION BY accountid ORDER BY micros)
