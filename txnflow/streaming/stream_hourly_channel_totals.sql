SELECT date_trunc('hour', transactiondate) AS hour_start,
       coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel, count(*) AS messages,
       sum(transactionamount) AS amount_total, max(transactionamount) AS amount_max,
       count(*) FILTER (loginattempts > 1) AS login_retries
FROM {{decoded_records}}
WHERE transactiondate IS NOT NULL
GROUP BY ALL
