WITH RECURSIVE links AS {{device_links}}, reach(accountid, other) AS (
    SELECT accountid, accountid FROM links
    UNION
    SELECT reach.accountid, b.accountid
    FROM reach JOIN links AS a ON a.accountid = reach.other JOIN links AS b USING (deviceid)
), members AS (
    SELECT accountid, min(other) AS ring_id, count(*) AS ring_accounts FROM reach GROUP BY accountid
), rings AS (
    SELECT ring_id, count(DISTINCT deviceid) AS ring_devices
    FROM members JOIN links USING (accountid)
    GROUP BY ring_id
)
SELECT accountid, ring_id, ring_accounts, ring_devices FROM members JOIN rings USING (ring_id)
