WITH placed AS (
    SELECT *, row_number() OVER log AS place, lead(sent_at) OVER log AS next_sent_at
    FROM {{logged_requests}}
    WINDOW log AS (PARTITION BY msg_partition ORDER BY sent_at, request_id)
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY msg_partition ORDER BY place) AS run
    FROM placed
    WHERE NOT ok
)
SELECT msg_partition, arg_min(request_id, place) AS first_request_id, min(sent_at) AS started_at,
       max(sent_at) AS last_failed_at, last(next_sent_at ORDER BY place) AS recovered_at,
       count(*) AS failed_requests, CAST(sum(record_count) AS BIGINT) AS failed_records
FROM failures
GROUP BY msg_partition, run
