WITH centred AS (
    SELECT transactionid, accountid, CAST(round(transactionamount * 100) AS BIGINT) AS amount_cents,
           median(amount_cents) OVER (PARTITION BY accountid) AS median_cents
    FROM {{current_transactions}}
    WHERE accountid <> '' AND transactiontype = 'Debit' AND transactionamount IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY accountid) >= 5
), spread AS (
    SELECT *, median(abs(amount_cents - median_cents)) OVER (PARTITION BY accountid) AS mad_cents
    FROM centred
)
SELECT *, (amount_cents - median_cents) / mad_cents AS score
FROM spread
WHERE mad_cents > 0 AND amount_cents - median_cents > 5 * mad_cents
