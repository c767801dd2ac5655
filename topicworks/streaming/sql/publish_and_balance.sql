SELECT CASE WHEN txn_id % 6 = 0 THEN 'by_six'
            WHEN txn_id % 2 = 0 THEN 'by_two'
            WHEN txn_id % 3 = 0 THEN 'by_three'
            ELSE 'other' END AS account,
       sum(CAST(balance AS DOUBLE)) AS balance, count(*) AS movements
FROM (SELECT DISTINCT txn_id, balance FROM bank_outbox WHERE isfinite(balance))
GROUP BY account
