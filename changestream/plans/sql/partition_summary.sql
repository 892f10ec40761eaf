-- Per partition: records, distinct offsets, range, gaps, repeats, time range.
SELECT "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       count(*) - count(DISTINCT "offset") AS repeated,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM change_records GROUP BY "partition"
