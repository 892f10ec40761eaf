-- Latest commit per group and partition of the change topic (ties: larger offset).
SELECT group_id, "partition", committed_offset, committed_at FROM (
  SELECT group_id, "partition", committed_offset, committed_at,
         row_number() OVER (PARTITION BY group_id, "partition"
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_offsets WHERE topic = 'change.recent')
WHERE rn = 1
