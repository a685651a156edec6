WITH RECURSIVE links AS {{device_links}}, spread(step, accountid, is_source, risk) AS (
    SELECT 0, accountid, is_source, CAST(is_source AS DOUBLE)
    FROM (SELECT DISTINCT accountid, accountid IN {{fraud_accounts}} AS is_source FROM links)
    UNION ALL
    SELECT step + 1, accountid, is_source, 0.15 * CAST(is_source AS DOUBLE) + 0.85 * avg(device_risk)
    FROM (SELECT *, avg(risk) OVER (PARTITION BY deviceid) AS device_risk
          FROM spread JOIN links USING (accountid))
    WHERE step < 10
    GROUP BY step, accountid, is_source
)
SELECT accountid, is_source, risk FROM spread WHERE step = 10
