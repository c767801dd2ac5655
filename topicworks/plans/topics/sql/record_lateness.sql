SELECT topic, band, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
       max(lateness) AS max_lateness_ms
FROM (
    SELECT topic,
           max(ms) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - ms AS lateness,
           CASE WHEN lateness = 0 THEN 'on_time'
                WHEN lateness <= 60000 THEN 'minute'
                WHEN lateness <= 300000 THEN 'five_minutes'
                WHEN lateness <= 3600000 THEN 'hour'
                WHEN lateness <= 86400000 THEN 'day'
                ELSE 'beyond_grace' END AS band
    FROM timed_records
)
GROUP BY topic, band
