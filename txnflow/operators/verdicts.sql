-- Each transaction's latest decided review.
SELECT transactionid, is_fraud
FROM fraud_reviews
WHERE is_fraud IS NOT NULL AND transactionid <> ''
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY reviewed_at DESC, review_id DESC) = 1
