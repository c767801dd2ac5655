SELECT DISTINCT txn_id,
       CASE WHEN txn_id % 6 = 0 THEN 'by_six'
            WHEN txn_id % 2 = 0 THEN 'by_two'
            WHEN txn_id % 3 = 0 THEN 'by_three'
            ELSE 'other' END AS msg_key,
       user_id, txn_time
FROM bank_outbox
