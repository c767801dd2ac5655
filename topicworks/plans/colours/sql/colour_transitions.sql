SELECT previous_colour AS from_colour, colour AS to_colour, count(*) AS moves,
       count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_colour) AS share,
       avg(ms - previous_ms) / 1000 AS mean_gap_seconds
FROM colour_moves
WHERE previous_colour IS NOT NULL
GROUP BY previous_colour, colour
