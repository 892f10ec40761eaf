-- Demo templates filled with each record's offset.
SELECT "partition", "offset", 'id_' || CAST("offset" AS VARCHAR) AS new_key,
       'sample value ' || CAST("offset" AS VARCHAR) AS new_value
FROM keyed_messages
