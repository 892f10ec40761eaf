-- Framed events of each capture stamped with the capture's close time.
WITH norm AS (
  SELECT capture_id, captured_at,
         string_split(replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10)),
                      chr(10) || chr(10)) AS pieces
  FROM feed_captures),
data AS (
  SELECT capture_id, captured_at, i,
         list_filter(string_split(pieces[i], chr(10)), lambda l: regexp_matches(l, '^data(:|$)')) AS lines
  FROM norm, range(1, len(pieces)) AS t(i))
SELECT capture_id,
       CAST(row_number() OVER (PARTITION BY capture_id ORDER BY i) - 1 AS INTEGER) AS seq,
       captured_at AS "timestamp"
FROM data
WHERE len(lines) > 0
