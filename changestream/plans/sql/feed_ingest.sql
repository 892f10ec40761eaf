-- One record per complete event frame of each capture: line ends normalised to LF,
-- frames split at blank lines, the text after the last blank line dropped, data lines
-- joined by LF without "data:" and one following space; frames without data give nothing.
WITH norm AS (
  SELECT capture_id,
         string_split(replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10)),
                      chr(10) || chr(10)) AS pieces
  FROM feed_captures),
frames AS (
  SELECT capture_id, pieces[i] AS frame, i
  FROM norm, range(1, len(pieces)) AS t(i)),
data AS (
  SELECT capture_id, i,
         list_filter(string_split(frame, chr(10)), lambda l: regexp_matches(l, '^data(:|$)')) AS lines
  FROM frames)
SELECT capture_id,
       CAST(row_number() OVER (PARTITION BY capture_id ORDER BY i) - 1 AS INTEGER) AS seq,
       array_to_string(list_transform(lines, lambda l: regexp_replace(l, '^data:? ?', '')), chr(10)) AS value
FROM data
WHERE len(lines) > 0
