-- Lag of each group behind the end of each partition.
WITH pos AS (
  SELECT group_id, "partition", committed_offset FROM (
    SELECT group_id, "partition", committed_offset,
           row_number() OVER (PARTITION BY group_id, "partition"
                              ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets WHERE topic = 'change.recent') WHERE rn = 1),
ends AS (SELECT "partition", max("offset") + 1 AS log_end FROM change_records GROUP BY "partition")
SELECT p.group_id, p."partition", p.committed_offset, e.log_end, e.log_end - p.committed_offset AS lag
FROM pos p JOIN ends e USING ("partition")
