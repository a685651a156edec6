SELECT age_decade, occupation, count(*) AS transactions,
       count(DISTINCT nullif(accountid, '')) AS accounts, avg(transactionamount) AS amount_mean,
       median(transactionamount) AS amount_median
FROM (
    SELECT *, if(customerage BETWEEN 1 AND 119, customerage // 10 * 10, -1) AS age_decade,
           coalesce(nullif(lower(trim(customeroccupation, ' ')), ''), 'unknown') AS occupation
    FROM {{current_transactions}}
    WHERE transactiontype = 'Debit' AND transactionamount IS NOT NULL
)
GROUP BY CUBE (age_decade, occupation)
HAVING count(*) > 0
