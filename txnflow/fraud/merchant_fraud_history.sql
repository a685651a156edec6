WITH transactions AS {{current_transactions}}, record AS (
    SELECT DISTINCT merchantid, reviewed_at, count(*) OVER so_far AS reviews,
           count(*) FILTER (is_fraud) OVER so_far AS frauds
    FROM (SELECT DISTINCT * FROM fraud_reviews) JOIN transactions USING (transactionid)
    WHERE is_fraud IS NOT NULL
    WINDOW so_far AS (PARTITION BY merchantid ORDER BY reviewed_at)
)
SELECT transactionid, t.merchantid, coalesce(reviews, 0) AS known_reviews,
       coalesce(frauds, 0) AS known_frauds, frauds / reviews AS fraud_rate
FROM transactions AS t
ASOF LEFT JOIN record ON t.merchantid = record.merchantid AND transactiondate > reviewed_at
WHERE t.merchantid <> '' AND transactiondate IS NOT NULL
