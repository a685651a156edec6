-- Each request of the delivery log once.
SELECT DISTINCT *, coalesce(http_status < 400, false) AS ok
FROM delivery_log
