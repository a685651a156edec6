SELECT transactionid, accountid,
       if(deviceid <> '', transactiondate = min(transactiondate)
           OVER (PARTITION BY accountid, deviceid), NULL) AS new_device,
       if(ipaddress <> '', transactiondate = min(transactiondate)
           OVER (PARTITION BY accountid, ipaddress), NULL) AS new_ip,
       if(merchantid <> '', transactiondate = min(transactiondate)
           OVER (PARTITION BY accountid, merchantid), NULL) AS new_merchant,
       if(location <> '', transactiondate = min(transactiondate)
           OVER (PARTITION BY accountid, location), NULL) AS new_location,
       count(DISTINCT nullif(deviceid, '')) OVER (
           PARTITION BY accountid ORDER BY epoch_us(transactiondate)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_devices
FROM {{account_transactions}}
