-- Which accounts used which devices online.
SELECT DISTINCT accountid, deviceid
FROM {{current_transactions}}
WHERE channel = 'Online' AND accountid <> '' AND deviceid <> ''
