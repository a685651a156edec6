WITH marked AS (
    SELECT *, transactiondate > INTERVAL 30 MINUTE + lag(transactiondate) OVER (
        PARTITION BY accountid ORDER BY transactiondate) AS after_pause
    FROM {{decoded_records}}
    WHERE accountid <> '' AND transactiondate IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY accountid ORDER BY transactiondate) AS session_no
    FROM marked
)
SELECT accountid, min(transactiondate) AS session_start, max(transactiondate) AS session_last,
       count(*) AS messages, count(DISTINCT nullif(transactionid, '')) AS transactions,
       max(loginattempts) AS max_login_attempts
FROM numbered
GROUP BY accountid, session_no
