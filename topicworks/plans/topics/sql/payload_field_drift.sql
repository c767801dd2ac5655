SELECT topic, field_name,
       CASE found WHEN 'VARCHAR' THEN 'string'
                  WHEN 'BIGINT' THEN 'number'
                  WHEN 'UBIGINT' THEN 'number'
                  WHEN 'DOUBLE' THEN 'number'
                  ELSE lower(found) END AS json_type,
       count(*) AS records, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
       list_contains(fields, field_name) AS declared
FROM (
    SELECT topic, fields, msg_ts,
           unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS found
    FROM json_records
)
GROUP BY ALL
