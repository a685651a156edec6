WITH letters AS (
    SELECT DISTINCT letter_id, CAST(timezone('UTC', failed_at) AS DATE) AS failed_day,
           from_json(if(json_valid(body), body, NULL), '[{"transactionid": "VARCHAR"}]') AS contents
    FROM dead_letters
), failed AS (
    SELECT letter_id, coalesce(unnest(contents).transactionid, '') AS id FROM letters
), stored AS (
    SELECT DISTINCT transactionid FROM received_txns WHERE transactionid <> ''
)
SELECT failed_day, count(DISTINCT letter_id) AS letters,
       count(DISTINCT letter_id) FILTER (contents IS NULL) AS unreadable_letters,
       count(id) AS records, count(*) FILTER (id = '') AS without_id,
       count(transactionid) AS already_stored,
       count(*) FILTER (id <> '' AND transactionid IS NULL) AS still_missing
FROM letters LEFT JOIN failed USING (letter_id) LEFT JOIN stored ON id = transactionid
GROUP BY failed_day
