SELECT ipaddress, CAST(date_trunc('week', txn_day) AS DATE) AS week_start, count(*) AS transactions,
       count(DISTINCT accountid) AS accounts,
       count(DISTINCT accountid) FILTER (loginattempts > 1) AS retry_accounts,
       count(DISTINCT nullif(deviceid, '')) AS devices, max(loginattempts) AS max_attempts
FROM {{account_transactions}}
WHERE channel = 'Online' AND ipaddress <> ''
GROUP BY ipaddress, week_start
HAVING accounts >= 2
