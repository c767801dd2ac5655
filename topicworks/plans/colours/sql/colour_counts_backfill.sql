SELECT colour, count(*) FILTER (replaced_on IS NULL) AS users
FROM colour_moves
GROUP BY colour
