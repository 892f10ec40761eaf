-- Zero-grace rule, ten-second windows: late when the window end is at or before
-- the largest timestamp among earlier offsets of the same partition.
SELECT "partition", "offset", window_start_ms,
       coalesce((window_start_ms + 10000) * 1000 <= clock, false) AS late
FROM (
  SELECT "partition", "offset",
         CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) * 10000 AS window_start_ms,
         max(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM change_records)
