SELECT * EXCLUDE (times), times[(len(times) + 1) // 2] AS p50_ms,
       times[(95 * len(times) + 99) // 100] AS p95_ms
FROM (
    SELECT CAST(timezone('UTC', sent_at) AS DATE) AS sent_day, count(*) AS requests,
           count(*) FILTER (ok) AS succeeded, count(*) FILTER (http_status >= 400) AS refused,
           count(*) FILTER (http_status IS NULL) AS unanswered, count(DISTINCT batch_id) AS batches,
           CAST(sum(if(ok, record_count, 0)) AS BIGINT) AS records_accepted,
           CAST(sum(if(ok, 0, record_count)) AS BIGINT) AS records_failed,
           list(elapsed_ms ORDER BY elapsed_ms) FILTER (elapsed_ms IS NOT NULL) AS times
    FROM {{logged_requests}}
    GROUP BY sent_day
)
