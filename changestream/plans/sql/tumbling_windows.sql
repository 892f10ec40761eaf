-- Each record's one-minute window in epoch milliseconds.
SELECT "partition", "offset",
       CAST(floor(epoch_us("timestamp") / 60000000) AS BIGINT) * 60000 AS window_start_ms,
       CAST(floor(epoch_us("timestamp") / 60000000) AS BIGINT) * 60000 + 60000 AS window_end_ms
FROM change_records
