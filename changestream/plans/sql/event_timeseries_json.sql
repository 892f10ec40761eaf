-- Ten-second counts as the time-series JSON value, keyed by window start.
SELECT w * 10000 AS window_start_ms,
       CAST(json_object('start_time', strftime(make_timestamp(w * 10000000), '%Y-%m-%dT%H:%M:%SZ'),
                        'end_time', strftime(make_timestamp((w + 1) * 10000000), '%Y-%m-%dT%H:%M:%SZ'),
                        'window_size', CAST(10000 AS BIGINT),
                        'event_count', count(*)) AS VARCHAR) AS value
FROM (SELECT CAST(floor(epoch_us("timestamp") / 10000000) AS BIGINT) AS w FROM change_records)
GROUP BY w
