SELECT topic, msg_partition, utc_day AS record_day, count(*) AS records,
       (SELECT min(r.msg_offset) FROM timed_records r
        WHERE r.topic = d.topic AND r.msg_partition = d.msg_partition AND r.utc_day >= d.utc_day)
           AS start_offset,
       max(msg_offset) AS last_offset
FROM timed_records d
GROUP BY topic, msg_partition, utc_day
