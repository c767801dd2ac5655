SELECT msg_partition, msg_offset, msg_key,
       CASE WHEN problem IS NULL THEN number END AS balance, problem
FROM (
    SELECT *, TRY_CAST(doc ->> 'balance' AS DOUBLE) AS number,
           CASE WHEN doc IS NULL THEN 'not_object'
                WHEN json_type(doc, '$.balance') IS NULL THEN 'missing'
                WHEN json_type(doc, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND isfinite(number) THEN NULL
                ELSE 'not_number' END AS problem
    FROM json_records WHERE topic = 'bank_topic'
)
