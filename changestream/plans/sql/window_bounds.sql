-- Bounds of each ten-second window that holds records.
SELECT w * 10000 AS window_start_ms,
       strftime(make_timestamp(w * 10000000), '%Y-%m-%dT%H:%M:%SZ') AS start_time,
       strftime(make_timestamp((w + 1) * 10000000), '%Y-%m-%dT%H:%M:%SZ') AS end_time,
       CAST(10000 AS BIGINT) AS window_size
FROM (SELECT DISTINCT CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) AS w FROM change_records)
