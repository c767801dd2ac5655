-- Without the list of runs. A line lies in a repeated run of two lines or more just if it is one
-- of two neighbours that occurred together before, so no longer runs need to be formed.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT *, lead(line) OVER in_document AS next_line
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW in_document AS (PARTITION BY doc_id ORDER BY number)
),
copies AS (
    SELECT *,
           strlen(line) >= 40
               AND row_number() OVER (PARTITION BY line ORDER BY doc_id, number) > 1 AS alone,
           next_line IS NOT NULL
               AND row_number() OVER (PARTITION BY line, next_line ORDER BY doc_id, number) > 1
               AS with_next
    FROM filled
),
judged AS (
    SELECT doc_id, number,
           alone OR with_next
               OR lag(with_next, 1, false) OVER (PARTITION BY doc_id ORDER BY number) AS is_copy
    FROM copies
),
all_judged AS (
    SELECT *,
           last_value(is_copy IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number)
           AND last_value(is_copy IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number DESC)
               AS goes
    FROM lines LEFT JOIN judged USING (doc_id, number)
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NOT TRUE),
                left(any_value(d.text), 0)) AS text,
       count(*) FILTER (is_copy) AS removed_lines
FROM documents d LEFT JOIN all_judged USING (doc_id)
GROUP BY doc_id
