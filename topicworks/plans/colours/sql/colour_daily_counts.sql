SELECT d.utc_day AS report_day, m.colour, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY d.utc_day) AS share
FROM (SELECT DISTINCT utc_day FROM colour_choices) d
JOIN colour_moves m
  ON m.utc_day <= d.utc_day AND d.utc_day < coalesce(m.replaced_on, DATE 'infinity')
GROUP BY d.utc_day, m.colour
