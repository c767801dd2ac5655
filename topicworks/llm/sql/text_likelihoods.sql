-- Without the score of the trained model. A blank, which is no word, stands for the end token.
WITH words AS (
    SELECT doc_id,
           unnest(list_append(
               regexp_extract_all(
                   translate(coalesce(text, ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+'),
               ' ')) AS token
    FROM documents
),
-- CRC-32, one bit at a time; 3988292384 is its polynomial.
folds AS (
    SELECT doc_id,
           xor(4294967295, list_reduce(
               flatten([[CAST(ascii(digit) >> place AS BIGINT) & 1 FOR place IN range(8)]
                        FOR digit IN string_split(CAST(doc_id AS VARCHAR), '')]),
               lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384),
               4294967295)) % 7 = 2 AS held_out
    FROM documents
),
counts AS (
    SELECT token, count(*) AS c FROM words JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY ALL
),
totals AS (
    SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM words JOIN folds USING (doc_id) LEFT JOIN counts USING (token), totals
GROUP BY ALL
