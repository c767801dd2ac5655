-- Terms shared by the SQL definitions of the queries.
WITH
all_records AS (
    SELECT 'bank_topic' AS topic, * FROM bank_topic
    UNION ALL BY NAME SELECT 'order_topic' AS topic, * FROM order_topic
    UNION ALL BY NAME SELECT 'payment_topic' AS topic, * FROM payment_topic
    UNION ALL BY NAME SELECT 'profile_topic' AS topic, * FROM profile_topic
    UNION ALL BY NAME SELECT 'discount_topic' AS topic, * FROM discount_topic
    UNION ALL BY NAME SELECT 'colour_topic' AS topic, * FROM colour_topic
),
timed_records AS (
    SELECT *, epoch_ms(msg_ts) AS ms, CAST(make_timestamp(epoch_us(msg_ts)) AS DATE) AS utc_day
    FROM all_records
),
payload_fields (topic, fields) AS (
    VALUES ('bank_topic', ['user', 'balance', 'timestamp']),
           ('order_topic', ['orderId', 'userId', 'products', 'amount']),
           ('payment_topic', ['orderId', 'status']),
           ('discount_topic', ['profile', 'amount'])
),
-- `doc` is null unless the value is a standard JSON object. DuckDB alone would also take NaN,
-- infinities and trailing commas.
json_records AS (
    SELECT *,
           CASE WHEN json_valid(msg_value)
                 AND regexp_matches(msg_value, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(msg_value, '"([^"\\]|\\.)*"', '0', 'g'),
                                        '(?i)nan|inf|,\s*[}\]]')
                THEN msg_value END AS doc
    FROM timed_records JOIN payload_fields USING (topic)
),
checked_records AS (
    SELECT *, coalesce(CASE topic
        WHEN 'bank_topic' THEN
            json_type(doc, '$.user') = 'VARCHAR'
            AND json_type(doc, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(TRY_CAST(doc ->> 'balance' AS DOUBLE))
            AND regexp_full_match(doc ->> 'timestamp',
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?')
            AND TRY_CAST(left(doc ->> 'timestamp', 10) AS DATE) IS NOT NULL
        WHEN 'order_topic' THEN
            json_type(doc, '$.orderId') = 'VARCHAR'
            AND json_type(doc, '$.userId') = 'VARCHAR'
            AND json_type(doc, '$.products') = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(doc, '$.products[*]'))
            AND json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(TRY_CAST(doc ->> 'amount' AS DOUBLE))
        WHEN 'payment_topic' THEN
            json_type(doc, '$.orderId') = 'VARCHAR' AND json_type(doc, '$.status') = 'VARCHAR'
        WHEN 'discount_topic' THEN
            json_type(doc, '$.profile') = 'VARCHAR'
            AND json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(TRY_CAST(doc ->> 'amount' AS DOUBLE))
        END, false) AS is_valid
    FROM json_records
),
valid_movements AS (
    SELECT msg_partition, msg_offset, msg_ts, ms, utc_day, msg_key AS account,
           doc ->> 'user' AS user_id,
           TRY_CAST(doc ->> 'balance' AS DOUBLE) AS movement,
           TRY_CAST(left(doc ->> 'timestamp', 26) AS TIMESTAMP) AS booked_at
    FROM checked_records WHERE topic = 'bank_topic' AND is_valid
),
keyed_movements AS (
    SELECT *,
           row_number() OVER in_log_order AS seq,
           sum(movement) OVER in_log_order AS balance_after
    FROM valid_movements WHERE account IS NOT NULL
    WINDOW in_log_order AS (PARTITION BY account ORDER BY msg_offset, msg_partition)
),
valid_orders AS (
    SELECT msg_partition, msg_offset, msg_ts, ms, utc_day, msg_key,
           doc ->> 'orderId' AS order_id,
           doc ->> 'userId' AS user_id,
           doc ->> '$.products[*]' AS products,
           TRY_CAST(doc ->> 'amount' AS DOUBLE) AS amount
    FROM checked_records WHERE topic = 'order_topic' AND is_valid
),
valid_payments AS (
    SELECT msg_partition, msg_offset, msg_ts, ms, utc_day, msg_key AS order_id,
           doc ->> 'status' AS status
    FROM checked_records WHERE topic = 'payment_topic' AND is_valid
),
paid_reports AS (
    SELECT * FROM valid_payments WHERE status = 'PAID'
),
discount_changes AS (
    SELECT msg_partition, msg_offset, msg_ts, ms, msg_key AS profile,
           doc ->> 'profile' AS payload_profile,
           CASE WHEN is_valid THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS discount
    FROM checked_records WHERE topic = 'discount_topic' AND msg_key IS NOT NULL
),
live_discounts AS (
    SELECT * FROM discount_changes
    QUALIFY row_number() OVER (
        PARTITION BY profile ORDER BY msg_offset DESC, msg_partition DESC) = 1
        AND discount IS NOT NULL
),
last_profile_records AS (
    SELECT * FROM profile_topic WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msg_key ORDER BY msg_offset DESC, msg_partition DESC) = 1
),
profile_instants AS (
    SELECT * FROM profile_topic WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msg_key, msg_ts ORDER BY msg_offset DESC, msg_partition DESC) = 1
),
profiled_orders AS (
    SELECT o.*, p.msg_value AS profile, p.msg_ts AS profile_ts
    FROM valid_orders o
    ASOF JOIN profile_instants p ON p.msg_key = o.msg_key AND p.msg_ts <= o.msg_ts
    WHERE p.msg_value IS NOT NULL
),
priced_orders AS (
    SELECT o.*, d.discount, o.amount - d.discount AS net
    FROM profiled_orders o JOIN live_discounts d USING (profile)
),
paid_pairs AS (
    SELECT o.msg_partition AS order_partition, o.msg_offset AS order_offset,
           p.msg_partition AS payment_partition, p.msg_offset AS payment_offset,
           o.order_id, o.user_id, o.products, o.net AS amount,
           greatest(o.msg_ts, p.msg_ts) AS paid_ts, o.msg_ts AS order_ts
    FROM priced_orders o
    JOIN paid_reports p ON p.order_id = o.order_id AND abs(p.ms - o.ms) <= 300000
),
arrivals AS (
    SELECT topic, msg_partition, msg_offset, msg_ts, coalesce(arrived_ts, msg_ts) AS arrived_ts
    FROM all_records LEFT JOIN (
        SELECT 'order_topic' AS topic, * FROM order_arrivals
        UNION ALL BY NAME SELECT 'payment_topic' AS topic, * FROM payment_arrivals
        UNION ALL BY NAME SELECT 'profile_topic' AS topic, * FROM profile_arrivals
        UNION ALL BY NAME SELECT 'discount_topic' AS topic, * FROM discount_arrivals
    ) USING (topic, msg_partition, msg_offset)
),
arrived_orders AS (
    SELECT * FROM valid_orders NATURAL JOIN arrivals WHERE topic = 'order_topic'
),
arrived_reports AS (
    SELECT * FROM paid_reports NATURAL JOIN arrivals WHERE topic = 'payment_topic'
),
arrived_profiles AS (
    SELECT * FROM profile_topic NATURAL JOIN arrivals WHERE topic = 'profile_topic'
),
arrived_discounts AS (
    SELECT * FROM discount_changes NATURAL JOIN arrivals WHERE topic = 'discount_topic'
),
colour_choices AS (
    SELECT msg_partition, msg_offset, msg_ts, ms, utc_day,
           split_part(msg_value, ',', 2) AS as_written,
           lower(split_part(msg_value, ',', 1)) AS user_id,
           lower(split_part(msg_value, ',', 2)) AS colour
    FROM timed_records
    WHERE topic = 'colour_topic' AND regexp_matches(msg_value, '(?s),.*[^,]')
),
colour_moves AS (
    SELECT *,
           lag(colour) OVER in_time_order AS previous_colour,
           lag(ms) OVER in_time_order AS previous_ms,
           lead(utc_day) OVER in_time_order AS replaced_on
    FROM colour_choices
    WINDOW in_time_order AS (PARTITION BY user_id ORDER BY msg_ts, msg_partition, msg_offset)
)
