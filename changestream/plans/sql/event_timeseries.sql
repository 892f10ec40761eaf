-- Records per ten-second window: ISO bounds, size in ms and count.
SELECT strftime(make_timestamp(w * 10000000), '%Y-%m-%dT%H:%M:%SZ') AS start_time,
       strftime(make_timestamp((w + 1) * 10000000), '%Y-%m-%dT%H:%M:%SZ') AS end_time,
       CAST(10000 AS BIGINT) AS window_size,
       count(*) AS event_count
FROM (SELECT CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) AS w FROM change_records)
GROUP BY w
