-- Records and distinct partitions per key of the keyed topic (null keys as one group).
SELECT key, count(*) AS records, count(DISTINCT "partition") AS partitions
FROM keyed_messages GROUP BY key
