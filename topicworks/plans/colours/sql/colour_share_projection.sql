WITH RECURSIVE held AS (
    SELECT colour,
           count(*) FILTER (replaced_on IS NULL)
               / (SELECT count(DISTINCT user_id) FROM colour_choices) AS share
    FROM colour_moves GROUP BY colour
),
chances AS (
    SELECT previous_colour, colour,
           count(*) / sum(count(*)) OVER (PARTITION BY previous_colour) AS chance
    FROM colour_moves GROUP BY previous_colour, colour
),
projected AS (
    SELECT 0 AS step, colour, share FROM held
    UNION ALL
    SELECT p.step + 1, coalesce(c.colour, p.colour), sum(p.share * coalesce(c.chance, 1))
    FROM projected p LEFT JOIN chances c ON c.previous_colour = p.colour
    WHERE p.step < 20
    GROUP BY ALL
)
SELECT h.colour, h.share AS share_now, coalesce(p.share, 0) AS share_projected
FROM held h LEFT JOIN projected p ON p.colour = h.colour AND p.step = 20
