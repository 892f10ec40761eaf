-- Dropped and received records per ten-second window that has drops.
WITH flagged AS (
  SELECT CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) * 10000 AS window_start_ms,
         coalesce((CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) * 10000 + 10000) * 1000
                  <= max(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM change_records)
SELECT window_start_ms, sum(CAST(late AS BIGINT)) AS dropped, count(*) AS received
FROM flagged GROUP BY window_start_ms HAVING sum(CAST(late AS BIGINT)) > 0
