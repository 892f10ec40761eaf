-- Records at or after the doc-indexer group's stored position per partition.
WITH pos AS (
  SELECT "partition", committed_offset FROM (
    SELECT "partition", committed_offset,
           row_number() OVER (PARTITION BY "partition"
                              ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets WHERE topic = 'change.recent' AND group_id = 'doc-indexer') WHERE rn = 1)
SELECT r.key, r.value, r."partition", r."offset", r."timestamp"
FROM change_records r JOIN pos p ON r."partition" = p."partition" AND r."offset" >= p.committed_offset
