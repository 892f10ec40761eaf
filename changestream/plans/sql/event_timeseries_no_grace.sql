-- Ten-second counts of the records the zero-grace rule keeps.
WITH flagged AS (
  SELECT CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) AS w,
         coalesce((CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) + 1) * 10000000
                  <= max(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM change_records)
SELECT strftime(make_timestamp(w * 10000000), '%Y-%m-%dT%H:%M:%SZ') AS start_time,
       strftime(make_timestamp((w + 1) * 10000000), '%Y-%m-%dT%H:%M:%SZ') AS end_time,
       CAST(10000 AS BIGINT) AS window_size, count(*) AS event_count
FROM flagged WHERE NOT late GROUP BY w
