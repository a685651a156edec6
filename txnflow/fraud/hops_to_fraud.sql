WITH RECURSIVE links AS {{device_links}},
reached(accountid, hops, nearest_source) USING KEY (accountid) AS (
    SELECT accountid, 0, accountid FROM {{fraud_accounts}}
    UNION ALL
    SELECT b.accountid, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links AS a USING (accountid) JOIN links AS b USING (deviceid)
    WHERE b.accountid NOT IN (SELECT accountid FROM recurring.reached)
    GROUP BY b.accountid
)
SELECT * FROM reached
