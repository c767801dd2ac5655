-- Without the words taken, which depend on the seed.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
-- The words per unit of weight if all the sources that fill up sooner are full. The highest holds.
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER sooner, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER sooner, 0)) AS level
    FROM sources
    WINDOW sooner AS (ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized d JOIN sources s ON s.source IS NOT DISTINCT FROM d.source
