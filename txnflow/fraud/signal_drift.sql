WITH records AS (
    SELECT *, true AS is_stored FROM {{current_transactions}}
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM {{decoded_records}} WHERE fault IS NULL AND transactionid <> ''
), signals AS (
    SELECT is_stored,
           ln(1 + abs(transactionamount)) AS log_amount,
           abs(transactionamount)
               / (1 + abs(transactionamount) + if(accountbalance < 0, 0, accountbalance))
               AS share_of_funds,
           ln(if(loginattempts > 0, loginattempts, NULL)) AS log_attempts,
           ln(if(transactionduration >= 0, 1.0 + transactionduration, NULL)) AS log_duration,
           CAST(hour(transactiondate) < 5 AS DOUBLE) AS at_night,
           CAST((epoch_us(transactiondate) - epoch_us(previoustransactiondate)) // 1000000
                BETWEEN 0 AND 600 AS DOUBLE) AS in_burst,
           CAST(lower(trim(transactiontype, ' ')) = 'debit' AS DOUBLE) AS is_debit,
           CAST(lower(trim(channel, ' ')) = 'online' AS DOUBLE) AS is_online
    FROM records
), bins AS (
    SELECT signal, count(*) FILTER (is_stored) AS stored, count(*) FILTER (NOT is_stored) AS streamed
    FROM signals UNPIVOT INCLUDE NULLS (value FOR signal IN (COLUMNS(* EXCLUDE is_stored)))
    GROUP BY signal, floor(4 * value)
), shares AS (
    SELECT *, (2 * stored + 1) / sum(2 * stored + 1) OVER (PARTITION BY signal) AS earlier,
           (2 * streamed + 1) / sum(2 * streamed + 1) OVER (PARTITION BY signal) AS later
    FROM bins
)
SELECT signal, CAST(sum(stored) AS BIGINT) AS stored_records,
       CAST(sum(streamed) AS BIGINT) AS streamed_records,
       sum((later - earlier) * ln(later / earlier)) AS stability_index
FROM shares
GROUP BY signal
